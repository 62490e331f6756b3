"""Column -> Column expressions: splitting, decoding, hashing, formatting."""

from streamtally.functions.formatting import trace_line
from streamtally.functions.hashing import string_hash_code, string_hash_key
from streamtally.functions.json import json_array_of, json_tuple_array
from streamtally.functions.text import (
    append_suffix,
    decode_utf8,
    encode_utf8,
    is_valid_utf8,
    split_words,
)

__all__ = [
    "append_suffix",
    "decode_utf8",
    "encode_utf8",
    "is_valid_utf8",
    "json_array_of",
    "json_tuple_array",
    "split_words",
    "string_hash_code",
    "string_hash_key",
    "trace_line",
]
