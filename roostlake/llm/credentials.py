"""Credentials in texts, told from copied examples by who else has them.

Everything here is a DataFrame expression, so texts never leave the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostlake.llm.jaccard import BROADCAST_KEYS, SIMILAR, WORDS
from roostlake.llm.spans import digest, find_spans, listing, overlaps
from roostlake.session import stage

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED = r"""(?s)^[A-Za-z_]+["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
#: What may part the lines of a key: white space, quotes and other signs, and line ends written as escapes.
_BREAK = r"(?:\\[nr]|[^A-Za-z0-9+/=-]){1,12}+"
#: A private key from its first line to its END line; without one, to the end of its base64 lines.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
               rf"|(?:{_BREAK}[A-Z][A-Za-z-]{{1,30}}+: [^\n\\]{{0,200}}+)*+(?:{_BREAK}[A-Za-z0-9+/]{{32,}}+={{0,2}}+)++"
               rf"(?:{_BREAK}(?=[A-Za-z]*+(?:[0-9+/=]|[ \t\r]*+(?:\n|\z)))[A-Za-z0-9+/]++={{0,2}}+)?)?")
#: All of a private key that is not its body: first and last line, headers and line ends.
KEY_FRAME = r"-----(?:BEGIN|END) [A-Z ]*-----|[A-Z][A-Za-z-]+: [^\n\\]*|\\[nr]|[^A-Za-z0-9+/=]"
#: High-recall patterns for other credentials: vendor tokens, signed web tokens, private keys.
OTHER = (r"gh[oprsu]_[A-Za-z0-9]{20,}+|xox[abeoprs]-[A-Za-z0-9-]{10,}+|sk_live_[A-Za-z0-9]{16,}+|AIza[A-Za-z0-9_-]{30,}+"
         r"|eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+|" + PRIVATE_KEY)
KINDS = ["assign", "access", "hex"]


def _is_key(span: Column) -> Column:
    return span["value"].startswith("-----BEGIN ")


def _secret(span: Column) -> Column:
    """The credential within a match: what is assigned, the body of a private key, or the whole match."""
    return (F.when(span["kind"] == "assign", F.regexp_replace(span["value"], ASSIGNED, ""))
            .when(_is_key(span), F.regexp_replace(span["value"], KEY_FRAME, "")).otherwise(span["value"]))


def credential_spans(text: Column) -> tuple[Column, Column]:
    """Matches of the strict formats, ordered by start and then kind, and other candidates."""
    assigned = F.filter(find_spans(text, "assign", ASSIGN), lambda s: F.length(_secret(s)) >= 6)
    rank = lambda s: F.array_position(F.array(*map(F.lit, KINDS)), s["kind"])
    strict = F.concat(assigned, find_spans(text, "access", ACCESS), find_spans(text, "hex", HEX))
    ordered = F.array_sort(F.transform(strict, lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s.alias("span"))))
    return F.transform(ordered, lambda o: o["span"]), find_spans(text, "other", OTHER)


def find_credentials(docs: DataFrame, keep: list[str], text: str = "text", owner: str = "source", widely: int = 3) -> DataFrame:
    """Spans that look like credentials in every whole text, judged by how widely they are copied.

    Candidates are hashed, and the corpus tells for each hash in how many distinct repositories
    (texts) and from how many distinct ``owner`` values it occurs.  A credential that ``widely`` or
    more owners have, in as many different texts, is a copied example; any other looks live.  Exact
    and near copies of a text count once, as they tell that the document was copied and not the
    credential.  A text that is nothing but the credential counts once for each owner.  Hashes and
    owners are made distinct in each task before they are shuffled, so one example that fills a
    third of the corpus stays cheap.

    Returns the columns of ``keep`` with ``strict`` (spans of the strict formats, all kept),
    ``live`` (the strict spans and other candidates that look live) and ``text_key``, a hash of the
    text.  A null or empty text has none, and a null owner counts as one owner of its own.
    Repeated rows are all returned.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    strict, other = credential_spans(body)
    with_hash = lambda spans: F.transform(spans, lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.xxhash64(_secret(s)).alias("hash")))
    rows = docs.select(*keep, F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("_owner"), F.xxhash64(body).alias("text_key"),
                       F.length(F.btrim(body, F.lit(" \t\r\n"))).alias("_size"), strict.alias("_strict"), other.alias("_other"))
    # A strict format may match a piece of a private key, but never all of it.
    rows = stage(rows.select(*keep, "_owner", "text_key", "_size", with_hash(F.col("_strict")).alias("strict"), with_hash(
        F.filter("_other", lambda o: _is_key(o) | ~overlaps(o, F.col("_strict")))).alias("other")), "credentials")

    seen = rows.select("_owner", "text_key", "_size", F.explode(F.concat("strict", "other")).alias("span"))
    alone = F.col("span.end") - F.col("span.start") >= F.col("_size")
    held = seen.select("span.hash", "_owner", F.when(alone, F.xxhash64("_owner")).otherwise(F.col("text_key")).alias("repository")).distinct()
    copies = stage(held.groupBy("hash").agg(F.count_distinct("_owner").alias("owners"), F.count_distinct("repository").alias("repositories")), "copies")
    wide = copies.where((F.col("owners") >= widely) & (F.col("repositories") >= widely)).select("hash")
    examples = _in_different_texts(docs.select(F.col(text).alias("text")), held.join(wide, "hash", "left_semi"), widely)
    copies = copies.join(examples, "hash", "left_anti")
    # Texts with the same hash have the same spans, so each is judged once.
    live = (seen.select("text_key", "span").distinct()
            .join(copies, F.col("span.hash") == F.col("hash"))
            .groupBy("text_key").agg(F.array_sort(F.collect_set(F.struct("span.start", "span.end", "span.kind", "owners", "repositories"))).alias("live")))
    empty = F.lit([]).cast(dict(live.dtypes)["live"])
    return (rows.join(live, "text_key", "left")
            .select(*keep, "text_key", "strict", "other", F.coalesce("live", empty).alias("live")))


def _shingles(text: Column) -> Column:
    """The set of a text's word shingles, as hashes."""
    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - WORDS + 1, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, F.lit(WORDS)))))

    # As the element of an array, the words are split once and not again for each shingle.
    return F.transform(F.array(F.split(F.lower(F.btrim(text, F.lit(" \t\r\n"))), r"\s+")), hashed)[0]


def _in_different_texts(docs: DataFrame, held: DataFrame, least: int) -> DataFrame:
    """Hashes that occur in at least ``least`` texts of which none is a near copy of another.

    In each round, one text of each hash is put aside with all its near copies; a hash that still
    has texts after ``least - 1`` rounds has enough.  So each text is compared with few others,
    however many hold the same hash.
    """
    left = stage(held.select("hash", "repository").distinct(), "held")
    keys = left.select("repository").distinct()
    count = keys.count()
    if not count:
        return left.select("hash")
    keys = F.broadcast(keys) if count <= BROADCAST_KEYS else keys
    texts = docs.withColumn("repository", F.xxhash64("text")).join(keys, "repository", "left_semi").dropDuplicates(["repository"])
    sets = stage(texts.select("repository", _shingles(F.col("text")).alias("shingles")), "shingles")
    for _ in range(least - 1):
        pairs = stage(left.join(left.groupBy("hash").agg(F.min("repository").alias("leader")), "hash").where("repository != leader"), "pairs")
        leaders = sets.select(F.col("repository").alias("leader"), F.col("shingles").alias("others"))
        shared = F.size(F.array_intersect("shingles", "others"))
        near = (pairs.select("repository", "leader").distinct().join(sets, "repository")
                .join(leaders.join(pairs.select("leader").distinct(), "leader", "left_semi"), "leader")
                .where(100 * shared >= SIMILAR * (F.size("shingles") + F.size("others") - shared)).select("repository", "leader"))
        left = stage(pairs.join(near, ["repository", "leader"], "left_anti").select("hash", "repository"), "apart")
    return left.select("hash").distinct()


def credential_summary(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per document: counts, a digest of the strict spans, all spans, and how many look live."""
    count = lambda kind: F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long")
    added = F.filter("live", lambda s: s["kind"] == "other")
    spans = F.array_sort(F.concat(*[F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"))) for spans in (F.col("strict"), added)]))
    return found.select(doc_id, *[count(k).alias(f"n_{k}") for k in KINDS], digest(F.col("strict")).alias("base_sha256"),
                        listing(spans).alias("spans"), F.size("live").cast("long").alias("n_live"))
