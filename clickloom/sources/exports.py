"""Reader for event log CSV exports with header rows.

Spark's CSV source applies a schema by position and uses one header for a whole directory, so an
extra or reordered column would silently shift values into the wrong fields. This reader maps columns
using each file's own header and rejects lines that do not match it, recording the reason.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions import (
    ROW_INDEX_IN_PARTITION,
    extend,
    with_column_no_pushdown,
    named_exprs,
)
from clickloom.functions.numbers import only_if
from clickloom.functions.text import (
    split_csv_line,
    empty_to_null,
    parse_decimal,
    parse_id,
    parse_utc_timestamp,
    unquote_csv_field,
)
from clickloom.operators.skew import SAMPLE_RATE, LookupTable, skew_sample
from clickloom.schemas import EVENT, EXPORT_LINES, Schema
from clickloom.session import SEED, session_settings
from clickloom.sources.storage import materialize, read_table

REJECTED_LINES = Schema(EXPORT_LINES, reason="string")

IS_ACCEPTED = "reason IS NULL"

_COLUMN_PARSERS = {
    "event_time": parse_utc_timestamp("event_time", " UTC"),
    "product_id": parse_id("product_id"),
    "user_id": parse_id("user_id"),
    "price": parse_decimal("price"),
}
_IS_HEADER_CANDIDATE = "contains(value, 'event_t')"
_ONE_SPLIT_PER_TASK = {
    "spark.sql.files.openCostInBytes": str(1 << 40),
    "spark.sql.files.maxPartitionNum": str((1 << 31) - 1),
}


@dataclass(frozen=True)
class Exports:
    """The column layouts and data lines of a set of CSV files.

    ``line_place`` increases monotonically within a file. ``sampled_lines`` is a :func:`skew_sample` of the
    lines, and ``file_names`` lists the files and may contain duplicates.
    """

    layouts: LookupTable
    lines: DataFrame
    sampled_lines: DataFrame
    file_names: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "Exports":
        """Load exports from a DataFrame of ``file_name``, ``line_no`` and ``line_text``."""
        data_df = extend(lines_df.where("line_no <> 1"), line_place="line_no")
        return cls(
            _parse_header_layouts(lines_df.where("line_no = 1")),
            data_df,
            skew_sample(data_df),
            lines_df.select("file_name"),
        )

    @classmethod
    def from_files(cls, spark: SparkSession, paths: str | Sequence[str]) -> "Exports":
        """Load exports from CSV files. The files are read in splits, so ``line_no`` is null.

        A task can only identify a file's first line if it reads a single split. One such scan
        materializes the first lines, any other header candidates, and the sample. Later scans
        then filter out headers by content, regardless of partitioning. ``line_place`` is the split's
        starting byte offset plus the row index within the task, so it stays below the next split's offset.
        """
        raw_df = spark.read.text(paths)
        columns = named_exprs(
            file_name="_metadata.file_path",
            line_no="bigint(NULL)",
            line_text="value",
            line_place=f"_metadata.file_block_start + {ROW_INDEX_IN_PARTITION}",
        )
        flags = named_exprs(
            first=f"{ROW_INDEX_IN_PARTITION} = 0 AND _metadata.file_block_start = 0",
            header_like=_IS_HEADER_CANDIDATE,
            sampled=f"rand({SEED}) < {SAMPLE_RATE}",
        )
        with session_settings(spark, _ONE_SPLIT_PER_TASK):
            flagged_df = materialize(
                raw_df.select(*columns, *flags).where("first OR header_like OR sampled")
            )

        headers_df = flagged_df.where("first")
        if flagged_df.where("first <> header_like").isEmpty():
            lines_df = raw_df.where(f"NOT {_IS_HEADER_CANDIDATE}").select(*columns)
        else:
            lines_df = _drop_header_lines(raw_df.select(*columns), headers_df)
        sample_df = flagged_df.where("sampled AND NOT first").select(*lines_df.columns)
        return cls(
            _parse_header_layouts(headers_df),
            lines_df,
            sample_df,
            headers_df.select("file_name"),
        )

    def sample(self) -> "Exports":
        """Return a copy containing only the sampled lines, to avoid parsing the rest."""
        return replace(self, lines=self.sampled_lines)

    def records(self) -> DataFrame:
        """Return each line with either its eight event fields as strings or a rejection ``reason``."""
        split_df = with_column_no_pushdown(
            self.layouts.attach(self.lines), "fields", split_csv_line("line_text")
        )
        validated_df = extend(
            split_df,
            reason="""CASE
                WHEN missing_columns IS DISTINCT FROM '' THEN 'unusable_header'
                WHEN line_text IS NULL THEN 'no_text'
                WHEN fields IS NULL THEN 'bad_quoting'
                WHEN size(fields) <> width THEN 'wrong_field_count'
            END""",
        )
        field_exprs = {
            name: only_if(IS_ACCEPTED, unquote_csv_field(f"get(fields, {name}_at)"))
            for name in EVENT
        }
        return validated_df.select(
            *REJECTED_LINES, "line_place", *named_exprs(**field_exprs)
        )

    def typed_records(self) -> DataFrame:
        """Parse :meth:`records` into the event schema's types. Unparseable values become null, or 0 for price."""
        parse_exprs = {
            name: _COLUMN_PARSERS.get(name, empty_to_null(name)) for name in EVENT
        }
        return extend(
            self.records(),
            **parse_exprs | {"price": f"coalesce({parse_exprs['price']}, 0D)"},
        )

    def events(self) -> DataFrame:
        """Return accepted lines as typed events. ``event_id`` is a struct that sorts by file name and line position."""
        accepted_df = self.typed_records().where(IS_ACCEPTED)
        return accepted_df.selectExpr(
            "struct(file_name, line_place) AS event_id", "file_name", *EVENT
        )

    def validate(self) -> DataFrame:
        """Report missing columns and counts of rejected lines and invalid values for each file."""
        parse_checks = {
            "bad_times": "event_time",
            "bad_product_ids": "product_id",
            "bad_user_ids": "user_id",
            "bad_prices": "price",
        }
        count_exprs = {
            "data_lines": "count(*)",
            "accepted": f"count_if({IS_ACCEPTED})",
            "rejected": "count(reason)",
            **{
                metric: f"count_if({field} <> '' AND {_COLUMN_PARSERS[field]} IS NULL)"
                for metric, field in parse_checks.items()
            },
            "no_session": "count_if(user_session = '')",
        }
        file_stats_df = (
            self.records().groupBy("file_name").agg(*named_exprs(**count_exprs))
        )
        report_df = file_stats_df.join(self.layouts.rows, "file_name", "full")
        defaults = {"missing_columns": ",".join(EVENT), **dict.fromkeys(count_exprs, 0)}
        return report_df.selectExpr("file_name", *defaults).fillna(defaults)


def _drop_header_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Drop each file's first line by position, for when content alone cannot identify the header.

    Only lines identical to the header are shuffled.
    """
    join_keys = ["file_name", "line_text"]
    matches_df = (
        LookupTable(headers_df.select(*join_keys, "first"), join_keys)
        .attach(lines_df)
        .where("first")
    )
    header_positions = LookupTable(
        matches_df.groupBy("file_name").agg(
            *named_exprs(first_place="min(line_place)")
        ),
        ["file_name"],
    )
    return (
        header_positions.attach(lines_df)
        .where("line_place > first_place")
        .drop("first_place")
    )


def _parse_header_layouts(headers_df: DataFrame) -> LookupTable:
    """Build a per-file lookup of event column positions and any missing or duplicated event columns."""
    names_expr = f"transform({split_csv_line('line_text')}, field -> {unquote_csv_field('field')})"
    missing_exprs = (
        f"if(size(filter(names, it -> it = '{name}')) = 1, NULL, '{name}')"
        for name in EVENT
    )
    layouts_df = extend(headers_df, names=names_expr).select(
        "file_name",
        *named_exprs(
            width="size(names)",
            missing_columns=f"concat_ws(',', {', '.join(missing_exprs)})",
        ),
        *named_exprs(
            **{
                f"{name}_at": f"int(array_position(names, '{name}')) - 1"
                for name in EVENT
            }
        ),
    )
    return LookupTable(layouts_df, ["file_name"])


def read_exports(spark: SparkSession, location: str) -> Exports:
    """Read exports from a CSV file, directory or glob, or from a ``.parquet`` table of raw lines."""
    if location.rstrip("/").endswith(".parquet"):
        return Exports.from_lines(read_table(spark, location, EXPORT_LINES))
    return Exports.from_files(spark, location)
