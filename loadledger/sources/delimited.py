r"""Read and write delimited text in the format of a database `COPY` command.

The format has one record per line, tab-separated fields, `\N` for null, and backslash escapes for control
characters. Unlike quoted CSV, it distinguishes nulls, empty strings and every kind of line break, and
Spark can split large files across tasks.

Escaping is applied to all fields of a line in one higher-order function. On a wide table, separate
expressions for each column would make Spark generate methods too large for the JVM to compile.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Column holding the raw line of a record that does not match the declared schema; null for valid records.
MALFORMED_LINE = "malformed_line"

_NULL = r"r'\N'"
_BACKSLASH = "chr(92)"
_TAB = "chr(9)"

# Maps each escape letter to the ASCII code of its control character.
_ESCAPES = {"b": 8, "t": 9, "n": 10, "v": 11, "f": 12, "r": 13}


def _escape(text: str) -> str:
    escaped = rf"replace({text}, {_BACKSLASH}, r'\\')"
    for letter, code in _ESCAPES.items():
        escaped = rf"replace({escaped}, chr({code}), r'\{letter}')"
    return f"if({text} IS NULL, {_NULL}, {escaped})"


def _unescape(field: str) -> str:
    # Temporarily encode escaped backslashes as octal so they cannot form an escape with the next letter.
    text = rf"replace({field}, r'\\', r'\134')"
    for letter, code in _ESCAPES.items():
        text = rf"replace({text}, r'\{letter}', chr({code}))"
    text = rf"replace({text}, r'\134', {_BACKSLASH})"
    return f"CASE WHEN {field} = {_NULL} THEN NULL WHEN contains({field}, {_BACKSLASH}) THEN {text} ELSE {field} END"


def write_delimited(df: DataFrame, path: str) -> None:
    """Write `df` as delimited text files in a new directory."""
    cast_exprs = ", ".join(f"string(`{name}`)" for name in df.columns)
    escaped_fields = f"transform(array({cast_exprs}), text -> {_escape('text')})"
    df.selectExpr(f"array_join({escaped_fields}, {_TAB}) AS value").write.text(path)


def read_delimited(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Parse delimited text files into the declared columns, followed by `MALFORMED_LINE`."""
    unescaped_fields = f"transform(split(value, {_TAB}), field -> {_unescape('field')})"
    casts = (
        f"try_cast(get(texts, {i}) AS {dtype}) AS `{name}`"
        for i, (name, dtype) in enumerate(columns.items())
    )
    df = (
        spark.read.text(path)
        .selectExpr("value", f"{unescaped_fields} AS texts")
        .selectExpr(
            *casts,
            "value AS _line",
            "size(texts) AS _fields",
            "size(filter(texts, text -> text IS NULL)) AS _null_fields",
        )
    )
    # A failed cast leaves more nulls in the parsed record than in the raw line.
    null_count = " + ".join(f"int(`{name}` IS NULL)" for name in columns)
    is_valid = f"_fields = {len(columns)} AND _null_fields = {null_count}"
    return df.selectExpr(
        *(f"`{name}`" for name in columns),
        f"if({is_valid}, NULL, _line) AS {MALFORMED_LINE}",
    )
