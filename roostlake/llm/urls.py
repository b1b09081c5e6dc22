"""URL filter: a blocked Bloom filter in front of an exact join with the listed URLs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A block has this many 64-bit words, and a listed URL sets one bit in each of them.
WORDS = 4
#: Listed URLs to a block (16 bits each, under 1% false positives), and the most blocks, which bound the broadcast to 40 MB.
KEYS_A_BLOCK, MOST_BLOCKS = 16, 1 << 20


def url_host(url: Column) -> Column:
    """Host of a URL in lower case (A-Z only); empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _bits(key: Column) -> list[Column]:
    """The bit of each word of a key's block."""
    digest = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(digest, 6 * w).bitwiseAND(F.lit(63)).cast("int"))
            for w in range(WORDS)]


def bloom_blocks(listed: DataFrame, key: str, blocks: int) -> DataFrame:
    """The filter as a table: one row (block, w0, w1, ...) for each block that has a bit set."""
    bits = [bit.alias(f"w{w}") for w, bit in enumerate(_bits(F.col(key)))]
    return (listed.select(F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"), *bits)
            .groupBy("block").agg(*[F.bit_or(f"w{w}").alias(f"w{w}") for w in range(WORDS)]))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all subdomains when
    the URL's path starts with the rule's path.  Each URL is expanded to the canonical forms under
    which a rule may list it (host suffixes times path beginnings).  The Bloom filter, whose size
    is bounded, drops nearly all forms that are not listed where they arise; the exact join removes
    its false positives.

    Returns the pages' columns with ``host``, ``path``, ``rule`` (null if none fits) and
    ``verdict`` (``allow`` if none fits); columns of these names are replaced.  Null and malformed
    URLs have an empty host and path, which no rule fits.  Repeated rows are all kept.  If a rule
    is listed twice with different verdicts, ``block`` wins.
    """
    rules = (rules.where("host != '' AND host IS NOT NULL")
             .groupBy(F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"))
             .agg(F.max("verdict").alias("verdict")))
    size = rules.agg(F.count("*").alias("n"), F.sort_array(F.collect_set(F.length("rule") - F.instr(F.concat("rule", F.lit("/")), "/") + 1)).alias("cuts")).first()
    blocks = min(MOST_BLOCKS, max(1, size["n"] // KEYS_A_BLOCK))
    pages = (pages.withColumn("host", url_host(F.col(url))).withColumn("path", url_path(F.col(url))))

    known = pages.where("host != ''").select("host", "path").distinct()
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    cuts = F.filter(F.lit(size["cuts"]).cast("array<int>"), lambda n: n <= F.length("path"))
    forms = (known.select("host", "path", F.explode(suffixes).alias("suffix"))
             .select("host", "path", "suffix", F.explode(cuts).alias("cut"))
             .select("host", "path", F.concat("suffix", F.expr("left(path, cut)")).alias("rule")))
    forms = forms.withColumn("block", F.pmod(F.xxhash64("rule"), F.lit(blocks)).cast("int"))
    hit = [F.col(f"w{w}").bitwiseAND(bit) == bit for w, bit in enumerate(_bits(F.col("rule")))]
    possible = forms.join(F.broadcast(bloom_blocks(rules, "rule", blocks)), "block")
    for test in hit:
        possible = possible.where(test)
    fitting = possible.select("host", "path", "rule").join(rules, "rule")
    longest = (fitting.groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule"), "rule", "verdict")).alias("best"))
               .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict")))
    kept = pages.drop("rule", "verdict")
    return (kept.join(longest, ["host", "path"], "left")
            .select(*kept.columns, "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))
