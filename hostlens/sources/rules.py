"""Rule packs: loading, validation and compilation.

A rule pack is a small CSV file without quoting whose **line order is rule
order**.  Two layouts exist:

* banner rules: ``os_name,os_flavor,port,service_name,info_pattern,purpose,prev_os_name``
* web page rules: ``os_name,os_flavor,grep_pattern,info,purpose,only_unknown``

Files arrive as ``rule_lines`` rows ``(pack, file_name, line_no, line)`` (see
:func:`read_rule_files` for reading real files).  Validation is a Spark job
producing one row per error; loading keeps a file only when it has no error.
``rule_id`` is always the 1-based line number, never a partition position.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostlens.sources.tables import RULE_LINES

BANNER_FIELDS = ("os_name", "os_flavor", "port", "service_name", "info_pattern",
                 "purpose", "prev_os_name")
WEB_FIELDS = ("os_name", "os_flavor", "grep_pattern", "info", "purpose", "only_unknown")

BANNER_RULES_FILE = "os_rules.csv"
WEB_RULES_FILE = "web_rules.csv"


class RuleValidationError(ValueError):
    """Raised when a rule file fails validation; carries the error rows."""

    def __init__(self, file_name: str, errors: list[tuple[int, str]]):
        self.file_name = file_name
        self.errors = errors
        listing = "; ".join(f"line {n}: {e}" for n, e in errors)
        super().__init__(f"rule file {file_name!r} has validation errors: {listing}")


def read_rule_files(spark: SparkSession, paths: list[str], pack: str) -> DataFrame:
    """Read rule CSV files as ``rule_lines`` rows, keeping line numbers.

    Each file is read whole (they are small; an empty file still gives one
    empty line), split on newlines and numbered with ``posexplode``, so
    numbering never depends on partitions.
    """
    raw = (spark.read.format("binaryFile").load(paths)
           .select(F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
                   F.make_valid_utf8(F.col("content").cast("string")).alias("value")))
    # file sources skip zero-length files; list them (rule packs are a few
    # files) so that an empty pack is still seen and reported
    empty = _empty_files(spark, paths)
    if empty:
        raw = raw.unionByName(spark.createDataFrame([(n, "") for n in empty],
                                                    "file_name string, value string"))
    lines = F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n", -1)
    return (raw.select("file_name", F.posexplode(lines).alias("pos", "line"))
            .select(F.lit(pack).alias("pack"), "file_name",
                    (F.col("pos") + 1).cast("int").alias("line_no"), "line"))


def default_rule_lines(spark: SparkSession) -> DataFrame:
    """The rule packs that come with the library, for common servers and network devices."""
    folder = resources.files("hostlens.sources") / "default_rules"
    rows = [(pack, name, number, line) for pack, name in (("banner", BANNER_RULES_FILE), ("web", WEB_RULES_FILE))
            for number, line in enumerate((folder / name).read_text("utf-8").splitlines(), 1)]
    return spark.createDataFrame(rows, RULE_LINES)


def _empty_files(spark: SparkSession, paths: list[str]) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    names = []
    for p in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        for st in jpath.getFileSystem(conf).globStatus(jpath) or []:
            if st.isFile() and st.getLen() == 0:
                names.append(str(st.getPath().getName()))
    return names


def _strip(col: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def _field(line: Column, i: int) -> Column:
    return F.get(F.split(line, ",", -1), i)


def _errors(lines: DataFrame, pack: str) -> DataFrame:
    commas = 6 if pack == "banner" else 5
    src = lines.filter(F.col("pack") == pack).select("file_name", "line_no", "line")
    t = _strip(F.col("line"))
    body = src.withColumn("t", t).filter(F.col("t") != "")
    n_commas = F.length("t") - F.length(F.translate("t", ",", ""))
    if pack == "banner":
        checks = [
            ("blank_os_name", _strip(_field(F.col("t"), 0)) == ""),
            ("bad_port", (_strip(_field(F.col("t"), 2)) != "")
             & (~_strip(_field(F.col("t"), 2)).rlike("^[0-9]+$")
                                | _strip(_field(F.col("t"), 2)).try_cast("int").isNull())),
            ("odd_quotes", F.pmod(F.length("t") - F.length(F.translate("t", "'", "")),
                                  F.lit(2)) == 1),
        ]
    else:
        flag = F.lower(_strip(_field(F.col("t"), 5)))
        checks = [
            ("blank_os_name", _strip(_field(F.col("t"), 0)) == ""),
            ("blank_pattern", _strip(_field(F.col("t"), 2)) == ""),
            ("bad_flag", ~flag.isin("true", "false", "")),
        ]
    found = F.when(n_commas != commas, F.array(F.lit("comma_count"))).when(
        F.col("line_no") == 1, F.array().cast("array<string>")).otherwise(
        F.filter(F.array(*[F.when(c, F.lit(name)) for name, c in checks]),
                 lambda e: e.isNotNull()))
    errs = body.select("file_name", "line_no", F.explode(found).alias("error"))
    if pack == "banner":
        # a file with no lines, or whose only line is empty, is an empty file
        per_file = src.groupBy("file_name").agg(
            F.count("*").alias("n"), F.max(F.length("line")).alias("w"))
        empty = per_file.filter((F.col("n") == 0) | ((F.col("n") == 1) & (F.col("w") == 0)))
        errs = errs.join(empty.select("file_name"), "file_name", "left_anti").unionByName(
            empty.select("file_name", F.lit(0).alias("line_no"),
                         F.lit("empty_file").alias("error")))
    return errs.select("file_name", F.col("line_no").cast("int"), "error").distinct()


def banner_rule_errors(lines: DataFrame) -> DataFrame:
    """Validate banner rule files: one row ``(file_name, line_no, error)`` per
    error.  Errors: ``empty_file`` (line 0), ``comma_count`` (not 6 commas;
    nothing else is checked on that line), ``blank_os_name``, ``bad_port``
    (not all ASCII digits, so ``%`` fails, or too large for a number) and ``odd_quotes``.  The header
    line only gets the comma check; blank lines are skipped."""
    return _errors(lines, "banner")


def web_rule_errors(lines: DataFrame) -> DataFrame:
    """Validate web rule files: ``comma_count`` (not 5), ``blank_os_name``,
    ``blank_pattern`` and ``bad_flag`` (not true/false/blank).  An empty
    file passes."""
    return _errors(lines, "web")


def _load(lines: DataFrame, pack: str) -> DataFrame:
    fields = BANNER_FIELDS if pack == "banner" else WEB_FIELDS
    src = lines.filter(F.col("pack") == pack)
    bad = _errors(lines, pack).select("file_name").distinct()
    parts = F.split(F.col("line"), ",", -1)
    rows = (src.filter((F.col("line_no") > 1) & (_strip(F.col("line")) != ""))
            .join(bad, "file_name", "left_anti")
            .select("file_name", F.col("line_no").cast("int").alias("rule_id"),
                    *[F.get(parts, i).alias(f) for i, f in enumerate(fields)])
            .filter(_strip(F.col("os_name")) != ""))
    if pack == "banner":
        port = F.when(_strip(F.col("port")).isin("", "%"), F.lit(None).cast("int")).otherwise(
            _strip(F.col("port")).try_cast("int"))
        return rows.select("file_name", "rule_id", "os_name", "os_flavor",
                           port.alias("port"), "service_name", "info_pattern", "purpose",
                           "prev_os_name")
    flag = F.coalesce(F.lower(_strip(F.col("only_unknown"))) == "true", F.lit(False))
    return rows.select("file_name", "rule_id", "os_name", "os_flavor", "grep_pattern",
                       "info", "purpose", flag.alias("only_unknown"))


def banner_rules(lines: DataFrame) -> DataFrame:
    """Ordered banner rules of every file that passes validation."""
    return _load(lines, "banner")


def web_rules(lines: DataFrame) -> DataFrame:
    """Ordered web rules of every file that passes validation."""
    return _load(lines, "web")


def load_rule_file(lines: DataFrame, pack: str, file_name: str,
                   strict: bool = True) -> list[dict]:
    """Load one rule file, refusing it when validation finds any error.

    Returns the rules in rule order as plain dicts.  Rule files are small
    by nature (hand-written packs); collecting them lets the jobs compile
    each rule into a literal predicate, so matching is a single scan.
    With ``strict`` a file with errors raises :class:`RuleValidationError`
    listing every error; otherwise it loads no rules.
    """
    one = lines.filter((F.col("file_name") == file_name) & (F.col("pack") == pack))
    # one job: the line count, every error and every rule of the file
    errs = _errors(one, pack).select(F.lit("error").alias("kind"),
                                     F.to_json(F.struct("line_no", "error")).alias("row"))
    rules = _load(one, pack).drop("file_name").select(F.lit("rule").alias("kind"),
                                                       F.to_json(F.struct("*")).alias("row"))
    count = one.agg(F.count("*").cast("string").alias("row")).select(
        F.lit("lines").alias("kind"), "row")
    rows = errs.unionByName(rules).unionByName(count).collect()
    n_lines = int(next(r.row for r in rows if r.kind == "lines"))
    if n_lines == 0:
        if not strict:
            return []
        raise RuleValidationError(file_name, [(0, "missing_file")])
    errors = sorted((e["line_no"], e["error"]) for e in
                    (json.loads(r.row) for r in rows if r.kind == "error"))
    if errors:
        if not strict:
            return []
        raise RuleValidationError(file_name, errors)
    fields = ["rule_id", *(BANNER_FIELDS if pack == "banner" else WEB_FIELDS)]
    loaded = [json.loads(r.row) for r in rows if r.kind == "rule"]
    return [{f: rule.get(f) for f in fields} for rule in sorted(loaded,
                                                                key=lambda x: x["rule_id"])]
