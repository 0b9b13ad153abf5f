"""Column expressions for staging text: scrubbing, quoting, NULL sentinels, byte limits, rendering.

Every function takes and returns a ``Column`` built from Spark's own functions, so it runs inside
whole-stage code generation with no Python on the executors.
"""

from stagekit.functions.render import render_text
from stagekit.functions.text import (
    NULL_SENTINEL,
    bool_to_int,
    decode_null_sentinel,
    encode_null_sentinel,
    remove_quotes,
    scrub_whitespace,
    truncate_chars,
    truncate_utf8,
)

__all__ = [
    "NULL_SENTINEL",
    "bool_to_int",
    "decode_null_sentinel",
    "encode_null_sentinel",
    "remove_quotes",
    "render_text",
    "scrub_whitespace",
    "truncate_chars",
    "truncate_utf8",
]
