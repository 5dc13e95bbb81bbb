"""Compact, reversible encoding of string ids, for job stages that only compare them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# A trailing tag byte distinguishes the two encodings, so distinct ids never collide.
_ENCODE_ID_SQL = "if(length({0}) % 2 = 0 AND {0} NOT RLIKE '[^0-9a-f]', unhex({0}) || X'01', binary({0}) || X'00')"
_DECODE_ID_SQL = "if(substr({0}, -1) = X'01', lower(hex(left({0}, length({0}) - 1))), string(left({0}, length({0}) - 1)))"


def encode_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    """Encode ``id_cols`` as binary. This halves the size of hex ids, which shuffles do not compress by default."""
    return df.withColumns({name: expr(_ENCODE_ID_SQL.format(name)) for name in id_cols})


def decode_ids(df: DataFrame, *id_cols: str) -> DataFrame:
    """Restore the exact original strings in columns encoded by ``encode_ids``."""
    return df.withColumns({name: expr(_DECODE_ID_SQL.format(name)) for name in id_cols})
