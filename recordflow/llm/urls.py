"""URL rules: decide for each URL whether a list blocks or allows it.

The listed entries (``host/path``) go into a blocked Bloom filter. It has a fixed largest size,
so every task can hold it. Each URL is tried against the filter with the entries that could cover
it; the few that pass are joined to the list itself, which removes the filter's false positives.
Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.sources.tables import read_table

#: Host and path prefix of each rule, and what it says.
PAGE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Host, then path up to the query or fragment.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

WORDS = 8  # 64-bit words in a block of the filter; a key sets one bit in each


def _block(key: str, blocks: int) -> str:
    return f"pmod(xxhash64({key}), {blocks})"


def _bit(key: str, word: int) -> str:
    """The bit that a key sets in one word of its block: six bits of a second hash choose it."""
    return f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(1, {key}), {6 * word}) & 63 as int))"


def bloom_blocks(keys: DataFrame, key: str, blocks: int = 65536) -> DataFrame:
    """Blocked Bloom filter of a text column: rows ``(block, w0 .. w7)``, at most ``blocks``."""
    return keys.groupBy(F.expr(_block(key, blocks)).alias("block")).agg(
        *(F.expr(f"bit_or({_bit(key, i)})").alias(f"w{i}") for i in range(WORDS)))


def may_contain(rows: DataFrame, key: str, filter_blocks: DataFrame, blocks: int = 65536) -> DataFrame:
    """Rows whose key the filter may hold. The filter has at most ``blocks`` rows of 72 bytes."""
    passed = " AND ".join(f"(w{i} & {_bit(key, i)}) != 0" for i in range(WORDS))
    return (rows.withColumn("block", F.expr(_block(key, blocks)))
            .join(F.broadcast(filter_blocks), "block")
            .where(passed)
            .drop("block", *(f"w{i}" for i in range(WORDS))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow",
               blocks: int = 65536) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each row of ``pages``.

    ``rules`` has ``rule`` (``host/path``) and ``verdict`` (``allow`` or ``block``). A rule covers
    its host and all subdomains where the URL's path starts with the rule's path. The longest
    rule wins, of equally long ones that with the longer host; a rule listed with both verdicts
    blocks. A rule without a slash covers every path of its host; one without a host covers nothing.
    Hosts are compared and returned in lower case. URLs that no rule covers get ``default`` and a null ``rule``.

    A null URL, or one without ``://``, has an empty host and path, which no rule covers. Repeated
    rows each keep their row. Columns of ``pages`` named like a result column are replaced. With
    an empty rule table every URL gets ``default``.
    """
    listed = (rules.withColumn("rule_host", F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER))
              .where("rule_host != ''")
              .withColumn("rule", F.expr("concat(rule_host, substr(rule, length(rule_host) + 1))"))
              .groupBy("rule", "rule_host").agg(F.max("verdict").alias("verdict")))
    # As many lengths as the longest rule has characters, however long the list.
    lengths = listed.agg(
        F.sort_array(F.collect_set(F.length("rule_host"))),
        F.sort_array(F.collect_set(F.length("rule") - F.length("rule_host")))).first()
    host_lengths, path_lengths = (F.array(*map(F.lit, x)).cast("array<int>") for x in lengths)

    parsed = pages.withColumns({
        "__host": F.translate(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")), UPPER, LOWER),
        "__path": F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))})
    host, path = F.col("__host"), F.col("__path")
    # The ends of the host at a label boundary, each with the beginnings of the path.
    hosts = F.transform(
        F.filter(host_lengths, lambda n: (n == F.length(host))
                 | (host.substr(F.length(host) - n, F.lit(1)) == ".") & (n < F.length(host))),
        lambda n: F.right(host, n))
    paths = F.transform(F.filter(path_lengths, lambda n: n <= F.length(path)), lambda n: F.left(path, n))
    tries = (parsed.select("__host", "__path").distinct()
             .withColumn("__end", F.explode(hosts))
             .withColumn("__start", F.explode(paths))
             .select("__host", "__path", F.concat("__end", "__start").alias("rule")))
    hits = may_contain(tries, "rule", bloom_blocks(listed, "rule", blocks), blocks)
    verdicts = (hits.join(listed, "rule")
                .groupBy("__host", "__path")
                .agg(F.max_by(F.struct("rule", "verdict"),
                              F.struct(F.length("rule"), F.length("rule_host"))).alias("__won")))
    return (parsed.join(verdicts, ["__host", "__path"], "left")
            .withColumns({"host": F.col("__host"), "path": F.col("__path"),
                          "rule": F.col("__won.rule"),
                          "verdict": F.coalesce("__won.verdict", F.lit(default))})
            .drop("__host", "__path", "__won"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages the URL rules let into the corpus."""
    listed = ", ".join(f"('{rule}', '{verdict}')" for rule, verdict in PAGE_RULES.items())
    rules = spark.sql(f"SELECT * FROM VALUES {listed} AS t(rule, verdict)")
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


PAGE_VERDICTS_SQL = r"""
WITH parsed AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
    FROM pages
), rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), fits AS (
    SELECT page_id, rule_host || rule_path AS rule, verdict,
           row_number() OVER (PARTITION BY page_id
                              ORDER BY length(rule_host || rule_path) DESC) AS place
    FROM parsed JOIN rules
      ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN (SELECT * FROM fits WHERE place = 1) USING (page_id)
"""
