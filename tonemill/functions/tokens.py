"""Truncate, pad and mask arrays of token ids to build fixed-length model inputs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, concat, lit, size


def truncate(token_ids: Column, start_id: int, end_id: int, max_length: int) -> Column:
    """Add start and end tokens, right-truncating the ids so the result fits in ``max_length``."""
    start, end = (array(lit(token).cast("bigint")) for token in (start_id, end_id))
    return concat(start, F.slice(token_ids, 1, max_length - 2), end)


def pad(token_ids: Column, pad_id: int, length: Column) -> Column:
    """Right-pad the token ids to ``length``."""
    pad_token = lit(pad_id).cast("bigint")
    return concat(token_ids, array_repeat(pad_token, length - size(token_ids)))


def attention_mask(n_tokens: Column, length: Column) -> Column:
    """Build a mask of size ``length``, with 1 for each real token followed by 0 for padding."""
    return concat(
        array_repeat(lit(1), n_tokens), array_repeat(lit(0), length - n_tokens)
    )
