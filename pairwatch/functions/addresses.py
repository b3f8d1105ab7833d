"""Column helpers for addresses and hashes.

Captured addresses come in mixed and lower case; every key comparison and every
output uses the lower-cased form.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS = r"^0x[0-9a-f]{40}$"
HASH = r"^0x[0-9a-f]{64}$"


def addr(col) -> Column:
    """Lower-cased address column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def is_address(col: Column) -> Column:
    """True for 0x followed by 40 lower-case hex digits."""
    return col.rlike(ADDRESS)


def is_hash(col: Column) -> Column:
    """True for 0x followed by 64 lower-case hex digits."""
    return col.rlike(HASH)


def topic_address(topic: Column) -> Column:
    """The address held in a 32-byte topic: 0x plus its last 40 hex digits."""
    return F.concat(F.lit("0x"), F.lower(F.substring(topic, -40, 40)))
