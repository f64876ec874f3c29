"""DataFrame operators over a panel of series keyed by ``series_id``."""
