"""Finding credentials in text: fixed patterns, and strings that look random to a character model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import bounded_sample, documents

# kind: (pattern, group that holds the secret, its least length), in the order of their rank.
# A run is as long as it can be, so a least length within the pattern drops the same matches.
PATTERNS = {
    "assign": ("""(?i:(password|passwd|secret|token|api_?key))["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("(AKIA[A-Z0-9]{16,})", 1, 20),
    "hex": ("([0-9a-f]{24,})", 1, 24),
}
# whole identifiers of at least 20 characters; the look-behind keeps matches from starting inside one
IDENTIFIER = "(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{20,})"
ORDINARY = "(?<![A-Za-z0-9+/_-])([A-Za-z][A-Za-z0-9_-]{7,})(?![A-Za-z0-9+/_=-])"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
SAMPLE_DOCS = 20_000
MADE_STRINGS = 4_000    # random strings, and as many ordinary identifiers, that are always among the samples
# words that programs and addresses are made of
NAMES = """access account action address admin amount api application archive article asset author backup balance batch block
branch browser buffer bucket button cache callback campaign cart catalog category channel check client cluster code column
comment commit common company component config connection content context cookie count country create customer dashboard data
database date default delete deploy design detail device directory document domain download draft element email enable
endpoint error event example export field file filter folder footer format frame function gateway global group handler
header height history host image import index info input instance invoice issue item job key label language layer layout
level library license link list listener local location login manager market member menu message method metric mobile model
module monitor name network notification number object offer option order organization output package page parameter parent
password path payment percent phone pipeline player plugin policy position post preview price process product profile
program project property protocol provider public query queue random rate record region release remote report request
resource response result return review role root route rule sample schedule schema score screen script search section
security segment select sender sequence server service session setting shipping shop signal site size source stage start
state static status storage stream string style subject submit summary support switch system table target task team
template test text theme thread ticket time title token tool total track transaction transfer translation type update
upload user utility value vendor version video view wallet warehouse webhook widget width window worker workflow""".split()
SHORT_PART = 4          # parts of a path below this length are judged with their neighbours only
MIN_LOG_RATIO = 0.7     # mean per character pair, in nats
PRIOR_PAIRS = 10        # pairs' worth of belief in the overall character frequencies
MASK = "[secret]"


def found(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern as ``start, rank, end, kind, value``, in code points.

    The text between matches and the matches themselves give the positions.
    """
    rank = list(PATTERNS).index(kind) if kind in PATTERNS else len(PATTERNS)
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    none = F.expr("cast(array() as array<struct<start:long,rank:int,end:long,kind:string,value:string>>)")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["value"].alias("value"))
        good = F.char_length(part["value"]) >= least
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(none)


def base_spans(text: Column) -> Column:
    """Matches of the fixed patterns, by position and then rank."""
    return F.array_sort(F.concat(*[found(text, kind, *rule) for kind, rule in PATTERNS.items()]))


def made_strings(spark: SparkSession, count: int = MADE_STRINGS) -> DataFrame:
    """``value, secret``: random strings of letters and digits, and identifiers joined from ordinary words.

    Hashes of running numbers choose characters and words, so the strings are the same in every run.
    """
    def pick(options: Column, *seeds: Column) -> Column:
        return F.element_at(options, (F.pmod(F.xxhash64(*seeds), F.size(options)) + 1).cast("int"))

    numbers, row = spark.range(count), F.col("id")
    characters = F.array(*[F.lit(c) for c in ALPHABET[:62]])
    secret = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(32)), lambda i: pick(characters, row, i)), "")
    words = F.transform(F.sequence(F.lit(1), F.lit(3)), lambda i: pick(F.array(*[F.lit(n) for n in NAMES]), F.lit(7), row, i))
    joined = [F.array_join(words, "_"), F.array_join(words, "-"), F.array_join(F.transform(words, F.initcap), ""), F.upper(F.array_join(words, "_"))]
    ordinary = pick(F.array(*joined), F.lit(8), row)
    return numbers.select(secret.alias("value"), F.lit(True).alias("secret")).unionAll(numbers.select(ordinary, F.lit(False)))


def labelled_strings(docs: DataFrame, rows: int = SAMPLE_DOCS) -> DataFrame:
    """``value, secret``: strings that the fixed patterns found, and ordinary identifiers beside them.

    They come from about ``rows`` documents, chosen by a hash of ``doc_id``.  ``made_strings`` are added, so
    that the models know both kinds whatever the documents hold.
    """
    text = F.coalesce("text", F.lit(""))
    some = bounded_sample(docs.select("doc_id", "text"), "doc_id", rows, 5)
    secrets = some.select(F.explode(base_spans(text)).alias("s")).select(F.col("s.value").alias("value"), F.lit(True).alias("secret"))
    words = some.select(F.explode(F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(1))).alias("value"))
    words = words.where(~F.col("value").rlike("[0-9a-f]{24}|AKIA[A-Z0-9]{16}")).select("value", F.lit(False))
    return secrets.unionAll(words).unionAll(made_strings(docs.sparkSession))


def pair_log_ratios(samples: DataFrame) -> list[float]:
    """Log ratio of each character's chance to follow another in secrets and in ordinary identifiers.

    ``samples`` has ``value`` and boolean ``secret``.  The result has one number per pair of the
    alphabet, at ``first * (size + 1) + second``; 0 stands for any other character.  With no
    sample of either label every ratio is 0.
    """
    size = len(ALPHABET) + 1
    codes = samples.where("char_length(value) > 1").select("secret", character_codes(F.col("value")).alias("codes"))
    pairs = codes.select("secret", F.explode(neighbours(F.col("codes"))).alias("pair"))
    counts = {True: np.zeros((size, size)), False: np.zeros((size, size))}
    for row in pairs.groupBy("secret", "pair.a", "pair.b").count().collect():    # two rows per pair of the alphabet at most
        counts[row.secret][row.a, row.b] = row["count"]
    if not counts[True].any() or not counts[False].any():
        return [0.0] * size * size

    def chances(seen: np.ndarray) -> np.ndarray:
        # rare first characters lean on how often the second one follows any
        overall = (seen.sum(axis=0) + 0.5) / (seen.sum() + 0.5 * size)
        return (seen + PRIOR_PAIRS * overall) / (seen.sum(axis=1, keepdims=True) + PRIOR_PAIRS)

    return np.log(chances(counts[True]) / chances(counts[False])).ravel().tolist()


def character_codes(value: Column) -> Column:
    """Places of a string's characters in the alphabet, from 1; 0 for any other."""
    return F.transform(F.split(value, ""), lambda c: F.when(c == "", 0).otherwise(F.instr(F.lit(ALPHABET), c)))


def neighbours(codes: Column) -> Column:
    """Each code with the next one, as ``a, b``."""
    count = F.size(codes) - 1
    return F.zip_with(F.slice(codes, 1, count), F.slice(codes, 2, count), lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Mean log ratio over the character pairs of a string."""
    table, size = F.lit(ratios), len(ALPHABET) + 1
    total = F.aggregate(neighbours(character_codes(value)), F.lit(0.0), lambda s, p: s + F.get(table, p["a"] * size + p["b"]))
    return total / (F.char_length(value) - 1)


def random_stretches(runs: Column, ratios: list[float], least: float) -> Column:
    """The stretches of 20 characters or more within ``runs`` that look random, as spans.

    The parts between slashes are judged one by one, so that path words do not hide a key among them.
    Neighbouring parts that pass form one stretch, as keys may hold slashes too.
    """
    def part(p: Column) -> Column:
        looks = F.when(F.char_length(p) < SHORT_PART, True).otherwise(log_ratio(p, ratios) >= least)
        return F.when(looks, p).otherwise(F.repeat(F.lit(" "), F.char_length(p)))

    # ordinary parts and the slashes beside them become blanks, which keeps all positions
    blanked = F.transform(runs, lambda x: F.struct(x["start"].alias("start"), F.regexp_replace(
        F.array_join(F.transform(F.split(x["value"], "/"), part), "/"), "/(?= )|(?<= )/", " ").alias("value")))

    def within(x: Column) -> Column:
        return F.transform(found(x["value"], "random", IDENTIFIER, 1, 20), lambda s: F.struct(
            (x["start"] + s["start"]).alias("start"), s["rank"].alias("rank"), (x["start"] + s["end"]).alias("end"),
            s["kind"].alias("kind"), s["value"].alias("value")))

    return F.filter(F.flatten(F.transform(blanked, within)), lambda s: log_ratio(s["value"], ratios) >= least)


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """Every row of ``docs`` as struct ``row`` with its ``spans``: ``start, rank, end, kind, value``, sorted.

    Besides the fixed patterns, identifiers of 20 characters or more, or stretches of them between
    slashes, become spans of kind ``random`` if two character models, of secrets and of ordinary
    identifiers, prefer the first.  They are trained on ``samples`` (see ``labelled_strings``).  A random span that overlaps a
    fixed one is left out.  A null text is an empty one.
    """
    ratios = pair_log_ratios(labelled_strings(docs) if samples is None else samples)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.coalesce("row.text", F.lit(""))
    spans = rows.select("row", base_spans(text).alias("base"), found(text, "random", IDENTIFIER, 1, 20).alias("more"))

    def wanted(x: Column) -> Column:
        return ~F.exists("base", lambda y: (y["start"] < x["end"]) & (x["start"] < y["end"]))

    more = F.filter(random_stretches(F.col("more"), ratios, min_log_ratio), wanted)
    return spans.select("row", F.array_sort(F.concat("base", more)).alias("spans"))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with a fixed mask in place of every secret; other text and all rows stay."""
    def step(state: Column, span: Column) -> Column:
        gap = F.expr("row.text").substr(state["at"].cast("int") + 1, (span["start"] - state["at"]).cast("int"))
        return F.when(span["start"] >= state["at"], F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.lit(MASK)).alias("out"))
                      ).otherwise(F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out")))

    masked = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step,
                         lambda s: F.concat(s["out"], F.expr("row.text").substr(s["at"].cast("int") + 1, F.lit(2**31 - 1))))
    text = F.when(F.size("spans") > 0, masked).otherwise(F.col("row.text"))
    return find_secrets(docs).select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every row of ``documents``."""
    def told(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: s["kind"] != "random")
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in PATTERNS]
    return find_secrets(documents(spark, data_dir)).select(
        F.col("row.doc_id").alias("doc_id"), *counts, F.sha2(told(fixed), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))
