"""Seed files: text lines ``cid;x1, x2, ...`` giving the starting centroid of each slot.

Seed files live at ``seeds/<dataset>/k<k>_v<n>.txt``; the path gives the number
of slots ``k`` and, through the dataset name, the width ``d``.  The table
``centroid_lines`` holds one row per line (``path, line_no, line``).

Lines are parsed with Column expressions over the whole table.  Reading one
file for a fit filters the table by path (pushed into the scan) and brings its
lines to the driver a task's worth at a time: a seed file is ``k`` centroids,
which every fit keeps on the driver anyway.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clusterloom.functions import text as T
from clusterloom.functions.vectors import width_of

PATH_RULE = r"^seeds/([^/]+)/k([0-9]+)_v[^/]*\.txt$"


def path_fields(path_col: str = "path") -> list:
    p = F.col(path_col)
    dataset = F.regexp_extract(p, PATH_RULE, 1)
    k = F.regexp_extract(p, PATH_RULE, 2)
    return [
        F.when(dataset != "", dataset).alias("dataset"),
        F.when(k != "", k).try_cast("int").alias("k"),
        width_of(F.when(dataset != "", dataset)).alias("d"),
    ]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (path, line_no); copies of a line carry the same text, the smallest is kept."""
    return lines.groupBy("path", "line_no").agg(F.min("line").alias("line"))


def parse_seed_lines(lines: DataFrame) -> DataFrame:
    """Adds the parse of each seed line.

    Columns added: ``dataset, k, d`` from the path; ``blank``; ``cid`` (int, or
    null when the slot token is not an integer); ``values`` (array<double>, or
    null unless every number token is a finite ASCII decimal); ``well_formed``
    (slot and numbers both parse); ``good`` (well formed with exactly ``d``
    numbers).
    """
    stripped = T.strip_ascii_ws(F.col("line"))
    parts = F.split(stripped, ";", -1)
    cid_token = T.strip_pad(F.get(parts, 0))
    numbers = T.tokens(F.get(parts, 1), ",")
    values = T.as_doubles(numbers)
    numbers_ok = (F.size(parts) == 2) & T.all_decimal(numbers) & T.all_finite(values)
    cid_ok = (F.size(parts) == 2) & T.is_integer(cid_token) & cid_token.try_cast("int").isNotNull()
    return (
        lines.select("*", *path_fields())
        .withColumn("blank", T.is_blank("line"))
        .withColumn("cid", F.when(~F.col("blank") & cid_ok, cid_token.try_cast("int")))
        .withColumn("values", F.when(~F.col("blank") & numbers_ok, values))
        .withColumn("well_formed", F.coalesce(F.col("cid").isNotNull() & F.col("values").isNotNull(), F.lit(False)))
        .withColumn("good", F.col("well_formed") & F.coalesce(F.size("values") == F.col("d"), F.lit(False)))
    )


def seed_file_report(lines: DataFrame) -> DataFrame:
    """Per seed file: line counts and which slots are present, repeated, missing or out of range."""
    parsed = parse_seed_lines(distinct_lines(lines))
    in_range = F.col("good") & (F.col("cid") >= 0) & (F.col("cid") < F.col("k"))
    per_line = parsed.select(
        "path", "k", "d", "blank", "good", "cid", in_range.alias("in_range"),
        (F.col("good") & ~in_range).alias("out_of_range"),
    )
    slots = (
        per_line.where("in_range")
        .groupBy("path", "cid")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).cast("int").alias("present"), F.count_if(F.col("n") > 1).cast("int").alias("repeated"))
    )
    files = per_line.groupBy("path").agg(
        F.first("k").alias("k"),
        F.first("d").alias("d"),
        F.count_if(~F.col("blank")).alias("lines"),
        F.count_if(F.col("good")).alias("good"),
        F.count_if(F.col("out_of_range")).alias("out_of_range"),
    )
    report = files.join(slots, "path", "left").select(
        "path", "k", "d", "lines", "good",
        F.coalesce("present", F.lit(0)).alias("present"),
        F.coalesce("repeated", F.lit(0)).alias("repeated"),
        (F.col("k") - F.coalesce("present", F.lit(0))).alias("missing"),
        "out_of_range",
    )
    accepted = (
        F.col("k").isNotNull()
        & (F.col("lines") == F.col("good"))
        & (F.col("repeated") == 0)
        & (F.col("missing") == 0)
        & (F.col("out_of_range") == 0)
    )
    return report.withColumn("accepted", F.coalesce(accepted, F.lit(False)))


def rejection_reason() -> F.Column:
    return (
        F.when(F.col("k").isNull(), F.lit("bad_path"))
        .when(F.col("lines") != F.col("good"), F.lit("malformed_line"))
        .when(F.col("out_of_range") > 0, F.lit("slot_out_of_range"))
        .when(F.col("repeated") > 0, F.lit("repeated_slot"))
        .when(F.col("missing") > 0, F.lit("missing_slot"))
    )


def ingest_seed_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed centroids of every accepted file, and the rejected files with a reason."""
    report = seed_file_report(lines)
    accepted = report.where("accepted").select("path")
    parsed = parse_seed_lines(distinct_lines(lines))
    typed = parsed.where("good").join(accepted, "path", "left_semi").select(
        "path", F.col("cid").alias("cluster_id"), F.col("values").alias("centroid")
    )
    rejected = report.where(~F.col("accepted")).select("path", rejection_reason().alias("reason"))
    return typed, rejected


@dataclass
class SeedFile:
    """One seed file's centroids, held on the driver: ``k`` slots of ``d`` numbers."""

    path: str
    dataset: str
    k: int
    d: int | None
    slots: dict[int, list[float]]

    def centroids(self) -> list[list[float]]:
        return [self.slots[i] for i in range(self.k)]


def _collect_file(lines: DataFrame, path: str) -> list:
    rows = parse_seed_lines(distinct_lines(lines.where(F.col("path") == path)))
    return sorted(rows.toLocalIterator(), key=lambda r: r["line_no"])


def seed_file_rows(lines: DataFrame, paths: DataFrame) -> dict[str, list]:
    """The parsed lines of all files named in the one column of ``paths``, by path and in line order, read in one job."""
    wanted = paths.toDF("path").distinct()
    rows = parse_seed_lines(distinct_lines(lines.join(wanted, "path", "left_semi")))
    files: dict[str, list] = {}
    for r in rows.toLocalIterator():
        files.setdefault(r["path"], []).append(r)
    return {path: sorted(found, key=lambda r: r["line_no"]) for path, found in files.items()}


def _header(path: str, rows: list) -> tuple[str, int, int | None]:
    if not rows:
        raise ValueError(f"seed file {path} not found")
    r = rows[0]
    if r["k"] is None or r["dataset"] is None:
        raise ValueError(f"seed file path {path} does not name a dataset and k")
    return r["dataset"], r["k"], r["d"]


def load_seed_file(lines: DataFrame, path: str, width: int | None = None) -> SeedFile:
    """Every non-blank line must be well formed, slots ``0..k-1`` once each, widths ``width`` (default the dataset's)."""
    rows = _collect_file(lines, path)
    dataset, k, d = _header(path, rows)
    width = d if width is None else width
    slots: dict[int, list[float]] = {}
    for r in rows:
        if r["blank"]:
            continue
        if not r["well_formed"]:
            raise ValueError(f"{path} line {r['line_no']}: malformed seed line {r['line']!r}")
        cid, values = r["cid"], list(r["values"])
        if not 0 <= cid < k:
            raise ValueError(f"{path} line {r['line_no']}: slot {cid} outside 0..{k - 1}")
        if cid in slots:
            raise ValueError(f"{path}: slot {cid} written twice")
        if width is not None and len(values) != width:
            raise ValueError(f"{path} line {r['line_no']}: {len(values)} numbers, expected {width}")
        slots[cid] = values
    missing = [i for i in range(k) if i not in slots]
    if missing:
        raise ValueError(f"{path}: slots {missing} missing")
    return SeedFile(path, dataset, k, width, slots)


def read_seed_file(lines: DataFrame, path: str, k: int | None = None, width: int | None = None,
                   require_all: bool = False) -> SeedFile:
    """Reads the first ``k`` lines of a seed file in line order; a later line wins a repeated slot.

    A blank or malformed line among them fails.  Slots never written are
    absent unless ``require_all`` is set, which makes a missing slot an error.
    ``width`` checks the number of coordinates when given.
    """
    return first_slots(path, _collect_file(lines, path), k, width, require_all)


def first_slots(path: str, rows: list, k: int | None = None, width: int | None = None, require_all: bool = False) -> SeedFile:
    """As :func:`read_seed_file`, for the parsed lines of a file."""
    dataset, file_k, d = _header(path, rows)
    k = file_k if k is None else k
    slots: dict[int, list[float]] = {}
    for r in rows[:k]:
        if r["blank"] or not r["well_formed"]:
            raise ValueError(f"{path} line {r['line_no']}: malformed seed line {r['line']!r}")
        cid, values = r["cid"], list(r["values"])
        if not 0 <= cid < k:
            raise ValueError(f"{path} line {r['line_no']}: slot {cid} outside 0..{k - 1}")
        if width is not None and len(values) != width:
            raise ValueError(f"{path} line {r['line_no']}: {len(values)} numbers, expected {width}")
        slots[cid] = values
    if require_all:
        missing = [i for i in range(k) if i not in slots]
        if missing:
            raise ValueError(f"{path}: slots {missing} missing")
    return SeedFile(path, dataset, k, width if width is not None else d, slots)


def first_accepted_file(lines: DataFrame, dataset: str) -> str:
    """The accepted seed file of ``dataset`` that sorts first by path."""
    report = seed_file_report(lines.where(F.col("path").startswith(f"seeds/{dataset}/")))
    row = report.where("accepted").agg(F.min("path").alias("path")).collect()[0]
    if row["path"] is None:
        raise ValueError(f"no accepted seed file for dataset {dataset}")
    return row["path"]
