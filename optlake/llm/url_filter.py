"""Allow or block crawled URLs by rules, and by boosted trees where no rule fits.

A rule names a host (with its subdomains) and the beginning of a path. URLs that
a rule judges are the labelled examples; gradient-boosted trees learn from their
lexical features and judge the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["url_chars", "host_chars", "host_depth", "path_chars", "path_depth", "digit_ratio", "entropy",
            "parameters", "suffix_block_share"]


@dataclass(frozen=True)
class Rule:
    """``host`` and all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Training:
    """Settings of the fit. ``max_urls`` bounds the sample of labelled URLs."""

    max_urls: int = 50_000
    trees: int = 10
    depth: int = 3
    least_suffix_urls: int = 20


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://`` or for a null URL."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def first_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else null."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.text), -len(rule.host), rule.text))
    fitting = [F.when(((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path)),
                      F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))) for rule in ordered]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def with_lexical_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of columns url, host and path."""
    url = F.coalesce("url", F.lit(""))
    chars = F.filter(F.split(url, ""), lambda char: char != "")
    size = F.greatest(F.length(url), F.lit(1))
    share = lambda char: F.size(F.filter(chars, lambda other: other == char)) / size
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    return urls.withColumns({
        "suffix": F.substring_index("host", ".", -1),
        "url_chars": F.length(url).cast("double"),
        "host_chars": F.length("host").cast("double"),
        "host_depth": count(F.col("host"), r"\."),
        "path_chars": F.length("path").cast("double"),
        "path_depth": count(F.col("path"), "/"),
        "digit_ratio": count(url, "[0-9]") / size,
        "entropy": F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda sum_, char: sum_ - share(char) * F.log2(share(char))),
        "parameters": count(F.regexp_extract(url, r"\?([^#]*)", 1), "[^&]+"),
    })


def with_suffix_share(urls: DataFrame, suffixes: dict[str, float], prior: float) -> DataFrame:
    """Add the share of blocked labelled URLs under each host's last label."""
    pairs = [F.lit(value) for pair in suffixes.items() for value in pair]
    known = F.element_at(F.create_map(*pairs), F.col("suffix")) if pairs else F.lit(None).cast("double")
    return urls.withColumn("suffix_block_share", F.coalesce(known, F.lit(prior)))


@dataclass
class UrlModel:
    trees: GBTClassificationModel
    suffixes: dict[str, float]
    prior: float

    def block_chance(self, urls: DataFrame) -> DataFrame:
        ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            with_suffix_share(urls, self.suffixes, self.prior))
        return self.trees.transform(ready).withColumn("block_chance", vector_to_array("probability")[1])


def train(judged: DataFrame, settings: Training = Training()) -> UrlModel | None:
    """Fit trees on URLs with a rule's verdict; None unless both verdicts occur.

    The sample of at most about ``settings.max_urls`` URLs is chosen by a hash of
    the URL; suffixes are counted over all labelled URLs. Suffixes with fewer than ``least_suffix_urls`` share
    the overall rate of blocks, which also bounds the number of suffixes kept.
    """
    labelled = judged.where(F.col("rule").isNotNull())
    counts = {row.verdict: row.n for row in labelled.groupBy("verdict").agg(F.count("*").alias("n")).collect()}
    if not counts.get(ALLOW) or not counts.get(BLOCK):
        return None
    share = min(1_000_000, max(1, int(1_000_000 * settings.max_urls / sum(counts.values()))))
    sample = with_lexical_features(labelled.where(F.pmod(F.xxhash64("url"), F.lit(1_000_000)) < share)).withColumn(
        "label", (F.col("verdict") == BLOCK).cast("double")).cache()
    try:
        prior = counts[BLOCK] / sum(counts.values())
        rates = labelled.groupBy(F.substring_index("host", ".", -1).alias("suffix")).agg(
            F.avg((F.col("verdict") == BLOCK).cast("double")).alias("rate"), F.count("*").alias("n"))
        suffixes = {row.suffix: row.rate for row in rates.where(F.col("n") >= settings.least_suffix_urls).collect()}
        ready = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
            with_suffix_share(sample, suffixes, prior)).select("features", "label")
        if ready.select("label").distinct().count() < 2:
            return None
        trees = GBTClassifier(maxIter=settings.trees, maxDepth=settings.depth, maxBins=32, seed=1).fit(ready)
    finally:
        sample.unpersist()
    return UrlModel(trees, suffixes, prior)


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               settings: Training = Training()) -> DataFrame:
    """One row per page: id, host, path, the rule that fits (or null), verdict and the trees' chance of a block.

    Null URLs, and URLs without ``://``, have an empty host and path; the trees
    judge them like any other. If the rules give no examples of both verdicts,
    URLs without a rule are allowed.
    """
    urls = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    host, path = host_and_path(F.col("url"))
    urls = urls.withColumns({"host": host, "path": path})
    found = first_rule(F.col("host"), F.col("path"), rules)
    judged = urls.withColumn("found", found).select("*", "found.*").drop("found")
    model = train(judged, settings)
    if model is None:
        scored = judged.withColumn("block_chance", F.lit(0.0))
    else:
        scored = model.block_chance(with_lexical_features(judged))
    own = F.when(F.col("block_chance") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(F.col("page_id").alias(id_col), "host", "path", "rule",
                         F.coalesce("verdict", own).alias("verdict"), "block_chance")
