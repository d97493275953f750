"""CSV export files read record by record, with the place of every record.

Files are ISO-8859-1 and comma separated, with a header.  A quote opens a quoted
field only at the field's start; quoted fields may hold commas, doubled quotes
and line breaks.  Files are read line by line and split like any text, so one
large file is many tasks' work.  Whether a line starts inside a quoted field
depends on all lines before it.  Each line is therefore summed up by what it
makes of either case; these summaries are combined within each block of a file,
and then over its blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.sinks.storage import qualified

# What a quoted field holds, the same up to its closing quote, and a whole quoted
# field with the comma before it.  The quantifiers never step back, so long fields are safe.
INNER = '[^"]*+(?:""[^"]*+)*+'
CLOSING = f'{INNER}"'
QUOTED = f',"{CLOSING}'
# One field with the comma before it.  Text after a closing quote belongs to the
# field; without a closing quote, all that follows does.
FIELD = f',("{INNER}(?:"[^,]*+|\\z)|[^,]*+)'
UNQUOTED = f'^"({INNER})(?:"([^,]*+))?\\z'


def opens_quote(text: Column) -> Column:
    """Whether a quoted field that starts in ``text`` is still open at its end."""
    return F.contains(F.regexp_replace(text, QUOTED, "_"), F.lit(',"'))


def export_lines(spark: SparkSession, path: str) -> DataFrame:
    """All lines under ``path``: ``file``, ``block``, their order ``seq`` within it, ``line``, and whether a quoted
    field is open after it if none (``after_closed``) or one (``after_open``) was before."""
    lines = (
        spark.read.options(lineSep="\n", recursiveFileLookup="true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("seq"),
            F.decode(F.col("value").cast("binary"), "ISO-8859-1").alias("line"),
        )
    )
    closes = F.col("line").rlike(f"^{CLOSING}")
    rest = F.regexp_replace("line", f"^{CLOSING}", "_")
    plain = ~F.contains("line", F.lit('"'))
    return lines.withColumns(
        {
            "after_closed": F.when(plain, False).otherwise(opens_quote(F.concat(F.lit(","), "line"))),
            "after_open": F.when(plain | ~closes, True).otherwise(opens_quote(rest)),
        }
    )


def with_state_before(rows: DataFrame, part: list[str], order: str) -> DataFrame:
    """Adds ``open_if_closed`` and ``open_if_open``: whether a quoted field is open before each row, for either
    state at the start of its ``part``.

    A row settles the state, keeps it or turns it round.  The state before a
    row is what the last settling row left, turned as often as rows since then
    turn it.
    """
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    settles = F.col("after_closed") == F.col("after_open")
    turns = F.sum(F.when(F.col("after_closed") & ~F.col("after_open"), 1).otherwise(0))
    counted = rows.withColumns({"__turns": turns.over(upto), "__earlier": F.coalesce(turns.over(before), F.lit(0))})
    settled = F.last(F.when(settles, F.struct(F.col("after_closed").alias("open"), "__turns")), ignorenulls=True)
    counted = counted.withColumn("__settled", settled.over(before))
    turned = (F.col("__earlier") - F.coalesce("__settled.__turns", F.lit(0))) % 2 == 1
    return counted.withColumns(
        {
            "open_if_closed": F.coalesce("__settled.open", F.lit(False)) != turned,
            "open_if_open": F.coalesce("__settled.open", F.lit(True)) != turned,
        }
    ).drop("__turns", "__earlier", "__settled")


def export_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the CSV files under ``path``: ``file``, ``line_number`` of its first line (from 1), ``header``
    and ``cells`` (arrays of field texts) and its ``text``.

    Headers and empty lines are no records, but count as lines.  CR LF is one
    line break.  A quoted field that is never closed runs to the end of its file.
    """
    lines = with_state_before(export_lines(spark, path), ["file", "block"], "seq")
    upto = Window.partitionBy("file", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    lines = lines.withColumns(
        {
            "at": F.row_number().over(upto),
            "begun_if_closed": F.sum(F.when(F.col("open_if_closed"), 0).otherwise(1)).over(upto),
            "begun_if_open": F.sum(F.when(F.col("open_if_open"), 0).otherwise(1)).over(upto),
        }
    )
    after = [F.when(F.col(c), F.col("after_open")).otherwise(F.col("after_closed")) for c in ("open_if_closed", "open_if_open")]
    last = F.max_by(F.struct(after[0].alias("after_closed"), after[1].alias("after_open"), "at", "begun_if_closed", "begun_if_open"), "at")
    blocks = with_state_before(lines.groupBy("file", "block").agg(last.alias("last")).select("file", "block", "last.*"), ["file"], "block")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.when(F.col("open_if_closed"), F.col("begun_if_open")).otherwise(F.col("begun_if_closed"))
    blocks = blocks.select(
        "file",
        "block",
        F.col("open_if_closed").alias("starts_open"),
        F.coalesce(F.sum("at").over(earlier), F.lit(0)).alias("lines_before"),
        F.coalesce(F.sum(begun).over(earlier), F.lit(0)).alias("records_before"),
    )
    placed = lines.join(blocks, ["file", "block"]).select(
        "file",
        (F.col("records_before") + F.when(F.col("starts_open"), F.col("begun_if_open")).otherwise(F.col("begun_if_closed"))).alias("record"),
        (F.col("lines_before") + F.col("at")).alias("line_number"),
        "line",
    )
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_number", "line"))), lambda x: x["line"]), "\n")
    records = (
        placed.groupBy("file", "record")
        .agg(F.min("line_number").cast("bigint").alias("line_number"), F.regexp_replace(joined, r"\r$", "").alias("text"))
        .filter(F.col("text") != "")
        .withColumn("cells", cells("text"))
    )
    first = records.groupBy("file").agg(F.min(F.struct("line_number", "cells")).alias("first"))
    return (
        records.join(first, "file")
        .filter(F.col("line_number") > F.col("first.line_number"))
        .select("file", "line_number", F.col("first.cells").alias("header"), "cells", "text")
    )


def cells(text: str) -> Column:
    """The field texts of a record, without enclosing quotes."""

    def unquoted(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, UNQUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(field.rlike(UNQUOTED), F.concat(inner, F.regexp_extract(field, UNQUOTED, 2))).otherwise(field)

    found = F.regexp_extract_all(F.concat(F.lit(","), F.col(text)), F.lit(FIELD), 1)
    return F.transform(found, unquoted)


def is_over_wide() -> Column:
    """Whether a record has more fields than its file's header, even if they are empty."""
    return F.size("cells") > F.size("header")


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the export files under ``path`` as text columns.

    Every file is read under its own header and columns are joined by name, so
    their order may differ from file to file.  Records with fewer fields than
    the header are padded with nulls; over-wide ones are skipped (see
    ``rejected_exports``).  Empty fields are null.  Column names come from a
    first pass over the files.  A missing path fails.
    """
    records = export_records(spark, path)
    headers = records.groupBy("header").agg(F.min("file").alias("file")).orderBy("file").select("header").collect()
    names = dict.fromkeys(name for row in headers for name in row.header)

    def value(name: str) -> Column:
        return F.nullif(F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1), F.lit(""))

    return records.filter(~is_over_wide()).select(*(value(name).alias(name) for name in names))


def rejected_exports(spark: SparkSession, path: str) -> DataFrame:
    """The records that ``read_export_csv`` skips, with their file (relative to ``path``) and first line."""
    base = qualified(spark, path).rstrip("/") + "/"
    return (
        export_records(spark, path)
        .filter(is_over_wide())
        .select(
            F.substring(F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B"))), len(base) + 1, 1 << 30).alias("file_name"),
            "line_number",
            F.size("header").alias("header_fields"),
            F.size("cells").alias("row_fields"),
            F.col("text").alias("row_text"),
        )
    )
