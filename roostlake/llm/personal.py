"""Personal data in texts: strict formats, and boosted trees over what else looks like it.

Everything here is a column expression, so texts never leave the JVM.
"""

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostlake.llm.spans import SPAN, digest, digits, find_spans, listing, overlaps, passes_luhn

# Possessive repeats and look-behinds only spare the search from trying a run again at each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: High-recall generators: numbers of 9 to 19 digits in any grouping, and addresses spelt out against robots.
NUMBER = r"[(]?[0-9](?:[ ().-]{0,2}[0-9]){8,18}+"
SPELT = r"[A-Za-z0-9._%+-]{1,64} ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:[(\[](?:dot|DOT)[)\]]|\.) ?[A-Za-z0-9-]{1,63})+"

#: What a candidate's score may depend on: its format, and the words in front of it.
FEATURES = ["digits", "letters", "longest_run", "groups", "parentheses", "dots", "hyphens", "distinct", "luhn", "spelt", "hint", "glued"]
HINT = r"(?i)(?:tel|phone|call|fax|mobile|contact|mail|card|reach)[^\n]{0,12}$"


def strict_spans(text: Column) -> dict[str, Column]:
    """Matches of the strict formats by kind; matches that fail their check are dropped."""
    part = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
    size = lambda s: F.length(digits(s["value"]))
    return {
        "email": find_spans(text, "email", EMAIL),
        "ip": F.filter(find_spans(text, "ip", IP), lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        "card": F.filter(find_spans(text, "card", CARD), lambda s: (size(s) <= 19) & passes_luhn(digits(s["value"]))),
        "phone": F.filter(find_spans(text, "phone", PHONE), lambda s: size(s).between(9, 15)),
    }


def candidate_spans(text: Column) -> Column:
    """What may be personal data.  No phone number has more than 15 digits, and a longer card number must pass its check."""
    possible = lambda s: (F.length(digits(s["value"])) <= 15) | passes_luhn(digits(s["value"]))
    return F.concat(F.filter(find_spans(text, "number", NUMBER), possible), find_spans(text, "address", SPELT))


def _features(text: Column, span: Column) -> Column:
    """The features of a candidate as array<double>, in the order of FEATURES."""
    value = span["value"]
    count = lambda pattern: F.size(F.regexp_extract_all(value, F.lit(pattern), F.lit(0)))
    before = F.substring(text, F.greatest(span["start"] - 19, F.lit(1)), F.least(span["start"], F.lit(20)))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    runs = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))
    numbers = [F.length(digits(value)), count("[A-Za-z]"), F.coalesce(F.array_max(F.transform(runs, F.length)), F.lit(0)), F.size(runs),
               count("[()]"), count(r"\."), count("-"), F.size(F.array_distinct(F.split(digits(value), ""))),
               passes_luhn(digits(value)), span["kind"] == "address", before.rlike(HINT), before.rlike("[A-Za-z0-9]$") | after.rlike("[A-Za-z0-9]")]
    return F.array(*[F.coalesce(n.cast("double"), F.lit(0.0)) for n in numbers])


def _tree_score(node, features: Column) -> Column:
    """A fitted regression tree as a column expression."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return (F.when(features[split.featureIndex()] <= float(split.threshold()), _tree_score(node.leftChild(), features))
            .otherwise(_tree_score(node.rightChild(), features)))


class CandidateModel:
    """Boosted trees that tell personal data among candidates, as column expressions."""

    def __init__(self, trees: list, weights: list[float], threshold: float):
        self.trees, self.weights, self.threshold = trees, weights, threshold

    def score(self, features: Column) -> Column:
        return sum((_tree_score(t, features) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0))

    def select(self, text: Column, candidates: Column) -> Column:
        scored = F.transform(candidates, lambda c: F.struct(c.alias("span"), _features(text, c).alias("features")))
        return F.transform(F.filter(scored, lambda c: self.score(c["features"]) >= self.threshold), lambda c: c["span"])


def fit_candidate_model(docs: DataFrame, text: str = "text", sample_docs: int | None = None, trees: int = 10,
                        precision: float = 0.98) -> CandidateModel | None:
    """Learn which candidates are personal data from what the strict formats confirm.

    Labels come from all different texts themselves: confirmed phone numbers and addresses, also in the looser form that the
    generators would see (no leading plus, ``(at)`` for ``@``), are examples; other numbers,
    such as those that fail their check digit, are counterexamples, unless they may be phone numbers themselves.  Candidates
    with the same features are counted on executors and weigh as many as they are, so the trees fit a small table however
    many texts there are.  Half of the candidates fit the
    trees; the other half sets the lowest threshold that reaches ``precision`` there and is at least
    even odds.  Returns None when there are no examples or counterexamples, or no threshold is good enough.
    ``sample_docs`` limits a quick trial to so many texts, spread evenly by a hash of the text.
    """
    body = F.col("body")
    rows = docs.select(F.col(text).alias("body")).where(body.rlike(f"{NUMBER}|@")).withColumn("key", F.xxhash64("body"))
    if sample_docs is not None:
        # Only keys are ordered; the texts of the chosen ones are read afterwards.
        rows = rows.join(F.broadcast(rows.select("key").distinct().orderBy("key").limit(sample_docs)), "key", "left_semi")
    rows = rows.withColumns(strict_spans(body))
    strict = F.concat("email", "ip", "card", "phone")
    loose_phone = F.transform("phone", lambda s: _as_candidate(s, "number", r"^\+[0-9]+[ .-]*", ""))
    loose_mail = F.transform("email", lambda s: _as_candidate(s, "address", "@", " (at) "))
    # A grouped number of 9 to 12 digits may be a phone number that lacks its plus, so it proves nothing.
    unclear = lambda c: F.length(digits(c["value"])).between(9, 12) & c["value"].rlike("[0-9][ ().-]+[0-9]")
    others = F.filter(find_spans(body, "number", NUMBER), lambda c: ~overlaps(c, strict) & ~unclear(c))
    labelled = F.concat(*[_examples(body, spans, label) for spans, label in ((loose_phone, 1.0), (loose_mail, 1.0), (others, 0.0))])
    # Copies of a text count once; only their features are shuffled.
    examples = (rows.select("key", labelled.alias("found")).dropDuplicates(["key"])
                .select(F.inline("found")).groupBy("label", "features").agg(F.count(F.lit(1)).cast("double").alias("weight"))
                .withColumn("fit", F.pmod(F.xxhash64("features"), F.lit(2)) == 0)
                .withColumn("vector", array_to_vector("features")).cache())
    try:
        counts = {(r["fit"], r["label"]): r["count"] for r in examples.groupBy("fit", "label").count().collect()}
        if any((part, label) not in counts for part in (True, False) for label in (0.0, 1.0)):
            return None
        fitted = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=trees, maxDepth=3, seed=7).fit(examples.where("fit"))
        model = CandidateModel([t._call_java("rootNode") for t in fitted.trees], list(fitted.treeWeights), 0.0)
        held = examples.where("NOT fit").select("label", "weight", F.round(model.score(F.col("features")), 3).alias("score"))
        right = wrong = 0
        best = None
        steps = held.groupBy("score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"),
                                           F.sum((1 - F.col("label")) * F.col("weight")).alias("wrong"))
        for step in steps.orderBy(F.desc("score")).collect():
            right, wrong = right + step["right"], wrong + step["wrong"]
            if right >= precision * (right + wrong):
                best = step["score"]
        if best is None:
            return None
        model.threshold = max(best - 0.0005, 0.0)
        return model
    finally:
        examples.unpersist()


def _examples(text: Column, spans: Column, label: float) -> Column:
    return F.transform(spans, lambda s: F.struct(F.lit(label).alias("label"), _features(text, s).alias("features")))


def _as_candidate(span: Column, kind: str, pattern: str, replacement: str) -> Column:
    """A confirmed span as a generator would have seen it, in the same surroundings."""
    return F.struct(F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                    F.regexp_replace(span["value"], pattern, replacement).alias("value"))


def find_personal_data(docs: DataFrame, text: str = "text", model: CandidateModel | None = None) -> DataFrame:
    """Add ``personal``, a struct with the spans of every whole text by kind.

    Fields ``email``, ``ip``, ``card`` and ``phone`` hold the matches of the strict formats;
    ``other`` holds the candidates that ``model`` selects and that overlap none of those.  A null
    or empty text has none.  A column named ``personal`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("personal", F.struct(*[spans.alias(kind) for kind, spans in strict_spans(body).items()]))
    strict = F.concat(*[F.col(f"personal.{kind}") for kind in ("email", "ip", "card", "phone")])
    other = F.lit([]).cast(SPAN)
    if model:
        fresh = F.filter(candidate_spans(body), lambda c: ~overlaps(c, strict))
        other = model.select(body, fresh)
    return found.withColumn("personal", F.col("personal").withField("other", other))


def personal_data_summary(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per document: counts, a digest of the strict spans, and the list of all spans."""
    kinds = ["email", "ip", "card", "phone"]
    strict = F.concat(*[F.col(f"personal.{k}") for k in kinds])
    return docs.select(
        doc_id, *[F.size(f"personal.{k}").cast("long").alias(f"n_{k}") for k in kinds],
        digest(strict).alias("base_sha256"), listing(F.concat(strict, "personal.other")).alias("spans"),
        F.size("personal.other").cast("long").alias("n_other"))
