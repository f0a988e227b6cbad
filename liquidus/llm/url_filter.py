"""Allow and block rules for URLs, looked up in cascades of Bloom filters.

The first filter of a cascade holds the listed keys, the second those unlisted
keys of the corpus that pass the first, the third the listed keys that pass the
second, and so on until no key is wrong. For every key of the corpus the answer
is then exact, and a scan needs only the filters, whose size follows the list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liquidus.llm.tables import stored

MAX_FILTER_WORDS = 8_000_000  # 64 MB


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both are empty without "://"."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


class BloomCascade:
    """Exact membership in ``listed`` for every key of ``universe``; both have one column, key."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        self.levels: list[tuple[DataFrame, int, int]] = []
        inside = stored(listed.select("key").distinct(), "listed")
        outside = stored(universe.select("key").distinct().join(inside, "key", "left_anti"), "unlisted")
        encoded, tested = inside, outside
        n, others = encoded.count(), tested.count()
        while n:
            # The first level lets through about as many unlisted keys as are listed, the others half of theirs.
            hashes = max(1, min(24, (max(others // n, 1)).bit_length())) if not self.levels else 1
            words = -(-max(64, int(n * hashes * 1.45)) // 64)
            if words > MAX_FILTER_WORDS:
                raise ValueError(f"{n} keys need a filter of {words * 8} bytes; split the list")
            self.levels.append((self._filter(encoded, words, hashes, len(self.levels)), words, hashes))
            passing = stored(tested.where(self._passes(F.col("key"), len(self.levels) - 1)), "passing")
            encoded, tested = passing, encoded
            others, n = n, encoded.count()

    @staticmethod
    def _slots(key: Column, words: int, hashes: int, level: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(100 * level + i)), F.lit(64 * words)) for i in range(hashes)]

    def _filter(self, keys: DataFrame, words: int, hashes: int, level: int) -> DataFrame:
        """One row with the filter's words in order."""
        slots = keys.select(F.explode(F.array(*self._slots(F.col("key"), words, hashes, level))).alias("slot"))
        bits = slots.select(F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bits"))
        blank = keys.sparkSession.range(words).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        full = bits.union(blank).groupBy("word").agg(F.bit_or("bits").alias("bits"))
        return stored(full.agg(F.array_sort(F.collect_list(F.struct("word", "bits")))["bits"].alias("words")), "filter")

    def _passes(self, key: Column, level: int) -> Column:
        table, words, hashes = self.levels[level]
        bits = table.scalar()
        found = [F.call_function("getbit", F.get(bits, F.shiftright(s, 6).cast("int")), s.bitwiseAND(63).cast("int")) == 1 for s in self._slots(key, words, hashes, level)]
        return reduce(lambda a, b: a & b, found)

    def contains(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first level that it fails tells which side it is on."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self._passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """``key``, host, path, rule and verdict ("allow" or "block") for every page.

    ``rules`` has host, path and verdict. A rule covers its host and all
    subdomains where the page's path starts with the rule's; of several, the
    longest decides, and "block" if both verdicts list it. Pages without a rule
    have a null rule and are allowed. Null and malformed URLs have an empty host.
    """
    host, path = split_url(F.col("url"))
    urls = stored(pages.select(key, host.alias("host"), path.alias("path")), "urls")
    labels = F.size(F.split("host", r"\."))
    # A page's possible keys: its host's last labels and its path's first characters, in the sizes that rules have.
    sizes = sorted(map(tuple, rules.select(labels, F.length("path")).distinct().collect()))

    def keys(n_labels: int, n_chars: int) -> tuple[Column, Column]:
        end = F.substring_index("host", ".", -n_labels)
        return end, F.concat(end, F.substring("path", 1, n_chars))

    possible = [keys(*size)[1] for size in sizes]
    if not possible:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    universe = stored(urls.select(F.explode(F.array(*possible)).alias("key")).distinct(), "keys")
    matches = []
    for verdict in ("allow", "block"):
        cascade = BloomCascade(rules.where(F.col("verdict") == verdict).select(F.concat("host", "path").alias("key")), universe)
        for size in sizes:
            end, whole = keys(*size)
            found = F.struct(F.length(whole).alias("size"), F.length(end).alias("host_size"), F.lit(verdict).alias("verdict"), whole.alias("rule"))
            matches.append(F.when(cascade.contains(whole), found))
    best = F.greatest(*matches)
    return urls.withColumn("best", best).select(key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
