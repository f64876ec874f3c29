"""macropanel: panel analytics of price indices and the policy decisions that respond to them.

Every operator is a plain ``DataFrame -> DataFrame`` function keyed by ``series_id``, so one call
handles any number of regional series. Jobs that read a folder of tables live in
:mod:`macropanel.plans`.
"""

__version__ = "0.1.0"
