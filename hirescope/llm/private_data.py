"""Personal data and credentials in texts, with built-in Spark functions only.

Four formats (e-mail and IP addresses, card and phone numbers) are found by
pattern and check digits; those spans always stand. Beyond them, generous
generators propose spans: any long code of letters and digits, any group of
digits. Boosted trees score a candidate by its format and the text before it,
and a threshold calibrated for precision selects those to add.

The trees learn from the candidates of all texts, labelled by rules of high precision:
known key formats, values after words such as "password", and checked numbers. They
carry these over to candidates that no rule names. Candidates with equal features are
counted together, so far fewer rows than candidates are fitted.
Fitted trees become one SQL expression, so scoring never leaves the text's row.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PRECISION = 0.95
TREES, DEPTH = 8, 3

_LOCAL = "[A-Za-z0-9._%+-]"
#: Repetitions are possessive: they match the same spans without retries.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z]*+[0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{12,}+",
    "number": r"(?<![A-Za-z0-9])[0-9](?:[\x20().-]{0,2}[0-9]){6,}+(?![A-Za-z])",
}
#: What a text must hold for a kind to be looked for; a digit where none is given.
SIGNS = {"email": "@", "phone": "+"}
_MARK, _OTHER = "\x01", "\x02"
_SPAN = "array<struct<start:bigint,end:bigint,value:string,before:string>>"
_BEFORE = 24
_BLOCK = 500
_CUE = r"(?i)(password|passwd|secret|token|key)\W{0,4}$"

FEATURES: dict[str, Callable[[Column], Column]] = {
    "length": lambda c: F.length(c["value"]),
    "digits": lambda c: F.length(F.regexp_replace(c["value"], "[^0-9]+", "")),
    "capitals": lambda c: F.length(F.regexp_replace(c["value"], "[^A-Z]+", "")),
    "separators": lambda c: F.length(F.regexp_replace(c["value"], "[A-Za-z0-9]+", "")),
    "changes": lambda c: F.size(F.split(c["value"], "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")),
    "hexadecimal": lambda c: c["value"].rlike("^[0-9a-f]+$").cast("int"),
    "after_cue": lambda c: c["before"].rlike(_CUE).cast("int"),
    "after_sign": lambda c: c["before"].rlike("[=:\"'+]\\s?$").cast("int"),
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first, as start, end (code points, end
    exclusive), value and the text before. ``text`` must not hold U+0001."""
    empty = F.array().cast(_SPAN)

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        F.right(pair["gap"], F.lit(_BEFORE)).alias("before"))
        return F.struct(end.cast("long").alias("at"), F.concat(state["found"], F.array(span).cast(_SPAN)).alias("found"))

    def located(parts: Column) -> Column:
        pairs = F.transform(F.sequence(F.lit(0), F.floor(F.size(parts) / 2).cast("int") - 1),
                            lambda i: F.struct(F.get(parts, 2 * i).alias("gap"), F.get(parts, 2 * i + 1).alias("value")))

        # Appending copies an array, so matches are gathered in blocks.
        def block(state: Column, own: Column) -> Column:
            done = F.aggregate(own, F.struct(state["at"].alias("at"), empty.alias("found")), place)
            return _with(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["found"], F.array(d["found"])).alias("found")))

        blocks = _with(pairs, lambda p: F.transform(
            F.sequence(F.lit(0), F.floor((F.size(p) - 1) / _BLOCK).cast("int")),
            lambda b: F.slice(p, b * _BLOCK + 1, F.lit(_BLOCK))))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))
        return F.when(F.size(parts) > 1, F.flatten(F.aggregate(blocks, start, block)["found"])).otherwise(empty)

    return _with(F.split(F.regexp_replace(text, pattern, f"{_MARK}$0{_MARK}"), _MARK), located)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


CHECKS: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: p.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
    "card": lambda v: F.length(_digits(v)).between(14, 19) & F.call_function("luhn_check", _digits(v)),
    "phone": lambda v: F.length(_digits(v)).between(10, 15),
}


def _kinds(text: Column, patterns: dict[str, str], first: int) -> Column:
    """Matches of several kinds in one array, with the kind and its rank."""
    found = []
    for rank, (kind, pattern) in enumerate(patterns.items(), first):
        possible = text.contains(SIGNS[kind]) if kind in SIGNS else text.rlike("[0-9]")
        spans = F.when(possible, matches(text, pattern)).otherwise(F.array().cast(_SPAN))
        if kind in CHECKS:
            spans = F.filter(spans, lambda s: CHECKS[kind](s["value"]))
        found.append(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            s["end"].alias("end"), s["value"].alias("value"), s["before"].alias("before"))))
    return F.array_sort(F.concat(*found))


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``base`` (checked spans of the four formats) and ``candidates``
    (proposals of the generators that overlap none of them)."""
    text = F.translate(F.coalesce("text", F.lit("")), _MARK, _OTHER)
    docs = docs.withColumn("base", _kinds(text, PATTERNS, 0)).withColumn(
        "proposed", _kinds(text, GENERATORS, len(PATTERNS)))
    free = F.filter("proposed", lambda c: ~F.exists(
        "base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])))
    return docs.withColumn("candidates", free)


@dataclass(frozen=True)
class SpanModel:
    """Weighted trees as SQL over the features of a candidate, and the least score."""
    trees: tuple[tuple[float, str], ...]
    threshold: float

    def score(self, candidate: Column) -> Column:
        """The boosted trees' probability that a candidate is private."""
        return self.score_features(F.struct(*[f(candidate).cast("double").alias(name) for name, f in FEATURES.items()]))

    def score_features(self, features: Column) -> Column:
        """The same from a struct of ``FEATURES``."""
        if not self.trees:
            return F.lit(0.0)
        return _with(features, lambda v: 1 / (1 + F.exp(-2 * sum(w * _tree(tree, v) for w, tree in self.trees))))


def _tree(text: str, values: Column) -> Column:
    """A fitted tree's printed form as nested conditions."""
    lines = iter([line.strip() for line in text.splitlines() if re.match(r"\s*(If|Else|Predict)", line)])

    def node() -> Column:
        line = next(lines)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]))
        feature, bound = re.match(r"If \(feature (\d+) <= ([-\d.Ee]+)\)", line).groups()
        low = node()
        next(lines)
        return F.when(values[list(FEATURES)[int(feature)]] <= float(bound), low).otherwise(node())

    return node()


def learn_spans(docs: DataFrame) -> SpanModel:
    """Fits the trees on the candidates and checked numbers of all ``docs``, and picks the
    lowest score at which ``PRECISION`` of a held-out half is right. Without both kinds of
    examples, nothing is added to the checked spans."""
    known = F.col("c.before").rlike(_CUE) | F.col("c.value").rlike("^AKIA[0-9A-Z]{16}$") | (F.col("c.rank") < len(PATTERNS))
    examples = (with_spans(docs.select("text"))
                .select(F.explode(F.concat(F.filter("base", lambda b: b["kind"].isin("card", "phone")), "candidates")).alias("c"))
                .select(known.cast("double").alias("label"), (F.pmod(F.xxhash64("c.value"), F.lit(2)) == 0).alias("held"),
                        *[f(F.col("c")).cast("double").alias(name) for name, f in FEATURES.items()])
                .groupBy("label", "held", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("uses"))
                .checkpoint())
    counts = {(r["held"], r["label"]) for r in examples.groupBy("held", "label").count().collect()}
    if len(counts) < 4:
        return SpanModel((), 1.0)
    ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples.where("NOT held"))
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=32, seed=7, weightCol="uses").fit(ready.select("features", "label", "uses"))
    model = SpanModel(tuple((w, t.toDebugString) for w, t in zip(fitted.treeWeights, fitted.trees)), 1.0)
    score = model.score_features(F.struct(*FEATURES))
    curve = (examples.where("held").select("label", "uses", F.floor(100 * score).alias("score"))
             .groupBy("score").agg(F.sum(F.col("label") * F.col("uses")).alias("right"), F.sum("uses").alias("all"))
             .orderBy(F.desc("score")).collect())
    right = every = 0
    threshold = 1.01
    for row in curve:
        right, every = right + row["right"], every + row["all"]
        if right >= PRECISION * every:
            threshold = row["score"] / 100
    return SpanModel(model.trees, threshold)


def find_private_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``base`` (checked spans) and ``spans`` (those and the candidates that the
    model selects), each by start, then kind. NULL and empty texts have none."""
    chosen = F.filter("candidates", lambda c: model.score(c) >= model.threshold)
    return (with_spans(docs).withColumn("spans", F.array_sort(F.concat("base", chosen)))
            .drop("proposed", "candidates"))
