"""Token ids packed for training data loaders: one binary value of little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import struct
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    transform,
)

ID_BYTES = 4
ID_TYPE = "<u4"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def count_ids(ids: Column | str) -> Column:
    """Return the number of token ids in each value of a packed binary column."""
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def to_id_array(ids: Column | str) -> Column:
    """Unpack a binary column of token ids into an array of bigints."""

    def decode_id(hex_digits: Column) -> Column:
        return conv(
            regexp_replace(hex_digits, "(..)(..)(..)(..)", "$4$3$2$1"), 16, 10
        ).cast("bigint")

    return transform(regexp_extract_all(F.hex(ids), lit(".{8}"), 0), decode_id)
