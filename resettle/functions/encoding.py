"""Base64 encoding of file content in the target's two formats: single-line and line-wrapped."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_LENGTH = 76
LINE_BYTES = LINE_LENGTH // 4 * 3


def base64_flat(content: Column) -> Column:
    """Encode content as padded, single-line base64. Used for photos and documents."""
    return F.replace(F.base64(content), F.lit("\r\n"))


def base64_lines(content: Column) -> Column:
    """Encode content as padded base64 in LF-terminated lines of 76 characters. Used for contract files."""
    encoded = F.base64(content)
    # A session config controls whether Spark chunks base64 output into lines. This check is constant-folded,
    # so only one branch remains in the plan. By default, that is the branch without the regex.
    chunking_enabled = F.base64(F.lit(bytes(LINE_LENGTH))).contains("\r\n")
    return (
        F.when(F.length(content) == 0, "")
        .when(chunking_enabled, F.concat(F.replace(encoded, F.lit("\r")), F.lit("\n")))
        .otherwise(F.regexp_replace(encoded, f"(.{{1,{LINE_LENGTH}}})", "$1\n"))
    )


def base64_lines_length(n_bytes: Column) -> Column:
    """Compute the output length of :func:`base64_lines` for ``n_bytes`` of content, without encoding it."""
    n_chars = F.ceil(n_bytes / 3) * 4
    return n_chars + F.ceil(n_chars / LINE_LENGTH)
