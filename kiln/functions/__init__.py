"""Column expressions. Each takes and returns a :class:`pyspark.sql.Column`."""

from kiln.functions.collections import map_get, map_total, split_list
from kiln.functions.dates import utc_date
from kiln.functions.labels import price_tier, profit_band
from kiln.functions.messages import decode_events, encode_events, event_message

__all__ = [
     "decode_events", "encode_events", "event_message",
    "map_get", "map_total",
    
    "price_tier", "profit_band",
    "split_list", "utc_date",
]
