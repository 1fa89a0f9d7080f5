"""Character encoding detection and conversion for vendor exports."""

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ENCODING = "utf-8"
# Maps each non-default encoding to its byte-order mark (BOM) and charset.
BOM_ENCODINGS = {
    "utf-8-bom": (codecs.BOM_UTF8, "UTF-8"),
    "utf-16le-bom": (codecs.BOM_UTF16_LE, "UTF-16LE"),
    "utf-16be-bom": (codecs.BOM_UTF16_BE, "UTF-16BE"),
}
# With this setting, a file truncated mid-character is treated as corrupt instead of failing the job.
LENIENT_DECODING = {"spark.sql.legacy.codingErrorAction": "true"}


def detect_encoding(content: Column) -> Column:
    bom_cases = [
        F.when(_starts_with(content, bom), name)
        for name, (bom, _) in BOM_ENCODINGS.items()
    ]
    return F.coalesce(*bom_cases, F.lit(DEFAULT_ENCODING))


def decoded(content: Column) -> Column:
    """Decode a file's bytes to text, stripping any byte-order mark."""
    bom_cases = [
        F.when(
            _starts_with(content, bom),
            F.decode(F.substr(content, F.lit(len(bom) + 1)), charset),
        )
        for bom, charset in BOM_ENCODINGS.values()
    ]
    return F.coalesce(*bom_cases, content.cast("string"))


def encode_text(text: Column, encoding: Column) -> Column:
    bom_cases = [
        F.when(encoding == name, F.concat(F.lit(bom), F.encode(text, charset)))
        for name, (bom, charset) in BOM_ENCODINGS.items()
    ]
    return F.coalesce(*bom_cases, text.cast("binary"))


def _starts_with(content: Column, prefix: bytes) -> Column:
    return F.substring(content, 1, len(prefix)) == F.lit(prefix)
