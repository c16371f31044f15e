"""Find secrets in every version of every file, scanning each content only once.

Versions are addressed by the SHA-256 of their content (a blob). A ledger
keeps, for each blob, the rules it was scanned with and the spans found. A run
scans only blobs, or blobs' missing rules, that the ledger lacks, appends the
result, and joins the findings back to every path that holds the blob. A copied
file, a revert and a second run cost no scan; raising a rule's version rescans
for that rule alone.

Everything runs as DataFrame expressions. A null content counts as empty.
Repeated rows stay repeated in the result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortfall.session import materialize


class Rule(NamedTuple):
    """A secret's pattern; matches whose ``group`` has under ``least`` characters are dropped."""

    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

MATCHES_AT_ONCE = 256

LEDGER_SCHEMA = "blob string, rules array<string>, spans array<struct<start:bigint,rank:int,end:bigint,rule:string,kind:string>>"
_SPANS = "array<struct<start:bigint,rank:int,end:bigint,rule:string,kind:string>>"


def blob_id(content: Column) -> Column:
    return F.sha2(F.coalesce(content, F.lit("")), 256)


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Spans of the rule's matches, from left to right, in code points with an exclusive end.

    The text between matches and the matches themselves come as two arrays;
    adding up their lengths gives each position. Each span found copies those
    before it, so matches are taken ``MATCHES_AT_ONCE`` at a time and joined at the end.
    """
    gaps = F.split(text, rule.pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))

    def piece(gap: Column, hit: Column) -> Column:
        secret = F.regexp_extract(hit, rule.pattern, rule.group) if rule.group else hit
        return F.struct(
            F.char_length(gap).cast("long").alias("gap"), F.char_length(hit).cast("long").alias("hit"),
            (F.char_length(secret) >= rule.least).alias("keep"),
        )

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["hit"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(rule.key).alias("rule"), F.lit(rule.kind).alias("kind"))
        found = F.when(x["keep"], F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.cast(_SPANS).alias("found"))

    def steps(state: Column, pieces: Column) -> Column:
        begin = F.struct(state["at"].alias("at"), F.array().cast(_SPANS).alias("found"))
        return F.aggregate(pieces, begin, step, lambda part: F.struct(
            part["at"].alias("at"), F.concat(state["found"], F.array(part["found"])).alias("found")))

    def all_steps(pieces: Column) -> Column:
        begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPANS}>").alias("found"))
        parts = F.sequence(F.lit(0), F.floor((F.size(pieces) - 1) / MATCHES_AT_ONCE).cast("int"))
        return F.flatten(F.aggregate(parts, begin, lambda state, i: steps(
            state, F.slice(pieces, i * MATCHES_AT_ONCE + 1, F.lit(MATCHES_AT_ONCE))), lambda state: state["found"]))

    # As the variable of a function, the pieces are cut out once and not for every part.
    spans = F.transform(F.array(F.zip_with(gaps, hits, piece)), all_steps)[0]
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(_SPANS))


def read_ledger(spark, path: str) -> DataFrame:
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def open_ledger(spark, path: str) -> DataFrame:
    """The ledger at ``path``; a new one is begun where there is none."""
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(path)
    return read_ledger(spark, path)


def scan_new(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan what the ledger lacks of ``versions`` (``path, content``) and append it.

    An append that fails leaves no rows behind, and one that is run again finds
    its blobs already scanned.
    """
    ledger = open_ledger(versions.sparkSession, ledger_path)
    wanted = F.array(*[F.lit(r.key) for r in rules])
    seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    # One path stands for all that hold a blob; only its text travels to the scan.
    holders = versions.select("path", blob_id(F.col("content")).alias("blob")).groupBy("blob").agg(F.min("path").alias("path"))
    missing = holders.join(seen, "blob", "left").select(
        "blob", "path", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules")
    ).where(F.size("rules") > 0)
    missing = materialize(missing).withColumnRenamed("path", "holder").hint("shuffle_hash")
    unseen = versions.select("path", F.coalesce("content", F.lit("")).alias("content")).join(
        missing, F.col("path").eqNullSafe(F.col("holder"))
    ).where(F.sha2("content", 256) == F.col("blob"))
    spans = [
        F.when(F.array_contains("rules", rule.key), find_spans(F.col("content"), rule, rank))
        .otherwise(F.array().cast(_SPANS))
        for rank, rule in enumerate(rules)
    ]
    unseen.select("blob", "rules", F.concat(*spans).cast(_SPANS).alias("spans")).write.mode("append").parquet(ledger_path)


def findings(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``path, blob, spans`` for every row of ``versions``, after scanning what is new.

    ``spans`` holds the current rules' findings by start, then in rule order.
    A path is a row's name: one that is repeated with other contents has a row
    for each.
    """
    scan_new(versions, ledger_path, rules)
    current = F.array(*[F.lit(r.key) for r in rules])
    found = (
        read_ledger(versions.sparkSession, ledger_path)
        .where(F.size("spans") > 0)
        .select("blob", F.explode("spans").alias("span"))
        .where(F.array_contains(current, F.col("span.rule")))
        .groupBy("blob").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    )
    return versions.select("path", blob_id(F.col("content")).alias("blob")).join(found, "blob", "left").select(
        "path", "blob", F.coalesce("spans", F.array().cast(_SPANS)).alias("spans")
    )
