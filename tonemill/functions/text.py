"""UTF-8 decoding and uncased word tokenization."""

import codecs

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, make_valid_utf8, startswith, substr, when

from tonemill.functions.arrays import filter_values

# Control and format characters other than tab, LF and CR, plus the replacement character.
_INVISIBLE = r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x{9f}\p{Cf}\x{fffd}]"
# The Unicode blocks of CJK ideographs.
_IDEOGRAPHS = r"\x{3400}-\x{4dbf}\x{4e00}-\x{9fff}\x{f900}-\x{faff}\x{20000}-\x{2fa1f}\x{30000}-\x{323af}"
# Matches a single-character token (captured) or any whitespace other than a plain space.
_WORD_BOUNDARY = rf"([\p{{P}}[:punct:]{_IDEOGRAPHS}])|[\t\n\r]|[^\P{{Z}} ]"


def decode_utf8_lossy(content: Column) -> Column:
    """Decode UTF-8, replacing each truncated sequence and each other invalid byte with U+FFFD."""
    return make_valid_utf8(content.cast("string"))


def decode_file_text(content: Column) -> Column:
    """Decode file content as lossy UTF-8, stripping a leading byte order mark."""
    has_bom = startswith(content, lit(codecs.BOM_UTF8))
    return decode_utf8_lossy(when(has_bom, substr(content, lit(4))).otherwise(content))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split a batch of texts into lowercase words with accents stripped. Null yields no words.

    Words are split on whitespace, and each punctuation mark, ASCII symbol and CJK ideograph is a
    separate token. This runs in Arrow because Spark SQL has no Unicode normalisation.
    """
    text = pc.replace_substring_regex(texts.cast(pa.string()), _INVISIBLE, "")
    text = pc.replace_substring_regex(pc.utf8_normalize(text, "NFD"), r"\p{Mn}", "")
    text = pc.replace_substring_regex(pc.utf8_lower(text), _WORD_BOUNDARY, r" \1 ")
    # Avoid utf8_split_whitespace, which can leave a trailing space at the end of a batch.
    words = pc.split_pattern(text, " ")
    return filter_values(words, pc.binary_length(words.flatten()).to_numpy() > 0)
