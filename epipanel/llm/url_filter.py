"""Allow or block URLs by rules and, where no rule fits, by lexical features.

Gradient-boosted trees judge a URL by its length, depth, share of digits,
character entropy, parameters, separators and how URLs under the same host
ending were labelled.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epipanel.sources.session_tables import work_dir

MAX_EXAMPLES = 20_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty without ``://`` or for null."""
    after = _after_scheme(url)
    return F.translate(F.regexp_extract(after, r"(?s)^[^/?#]*", 0), CAPITALS, SMALL)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str | Column) -> Column:
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` to verdict) that fits the host
    or a parent domain and begins the path; null if none fits."""
    fit = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        fit = F.when(fits, rule).otherwise(fit)
    return fit


def _host_ending(host: Column) -> Column:
    return F.substring_index(host, ".", -2)


def lexical_features(url: Column) -> Column:
    """Length, depth, digit share, entropy, parameters and separators."""
    url = F.coalesce(url, F.lit(""))
    host, path = url_host(url), url_path(url)
    length = F.greatest(F.length(url), F.lit(1)).cast("double")
    letters = F.split(host, "")
    n = F.greatest(F.length(host), F.lit(1)).cast("double")

    def share(letter: Column) -> Column:
        p = (F.length(host) - F.length(F.replace(host, letter, F.lit("")))) / n
        return F.when(p > 0, -p * F.log2(p)).otherwise(0.0)

    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, letter: total + F.when(letter == "", 0.0).otherwise(share(letter)))
    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    return F.array(
        length, F.length(host).cast("double"), F.length(path).cast("double"), count(path, "/[^/]+"), count(host, r"\."),
        count(url, "[0-9]") / length, count(host, "[0-9]") / n, entropy, count(url, "[?&][^=&#]*="), count(host, "-"), count(path, "[-_]"),
        url.startswith("https").cast("double"),
    )


class UrlModel:
    """Trees and host-ending statistics fitted to labelled URLs."""

    def __init__(self, endings: DataFrame | None, base_rate: float, trees):
        self.endings, self.base_rate, self.trees = endings, base_rate, trees

    def features(self, df: DataFrame, url: str) -> DataFrame:
        joined = df.withColumn("_ending", _host_ending(url_host(url))).join(F.broadcast(self.endings), "_ending", "left")
        known = F.array(F.log1p(F.coalesce("_seen", F.lit(0))), F.coalesce("_rate", F.lit(self.base_rate)))
        return joined.withColumn("_vector", array_to_vector(F.concat(lexical_features(F.col(url)), known)))

    def score(self, df: DataFrame, url: str = "url", score: str = "block_score") -> DataFrame:
        """Add the probability that a URL should be blocked. All rows stay."""
        kept = df.drop(score)
        if self.trees is None:
            return kept.withColumn(score, F.lit(self.base_rate))
        # Numbered names, as the table may have columns called like the model's.
        numbers = {c: f"c{i}" for i, c in enumerate(kept.columns)}
        scored = self.trees.transform(self.features(kept.toDF(*numbers.values()), numbers[url]))
        return scored.select(*[F.col(n).alias(c) for c, n in numbers.items()], vector_to_array("_probability")[1].alias(score))


def fit_url_model(labelled: DataFrame, limit: int = MAX_EXAMPLES) -> UrlModel:
    """Fit a model to rows of ``url`` and ``blocked`` (0 or 1). All distinct
    URLs count, or ``limit`` of them chosen by hash. Half of them give the
    host-ending statistics and half the trees. Without examples of both
    kinds every URL scores the share of blocked ones (0 if there are none).
    """
    spark = labelled.sparkSession
    work_dir(spark)
    rows = labelled.filter("url is not null and blocked is not null").groupBy("url").agg(F.max(F.col("blocked").cast("double")).alias("blocked"))
    rows = rows.orderBy(F.xxhash64("url"), "url").limit(limit).withColumn("half", F.pmod(F.xxhash64(F.reverse("url")), F.lit(2))).checkpoint()
    base_rate = rows.agg(F.avg("blocked")).first()[0] or 0.0
    endings = (
        rows.filter("half = 0").groupBy(_host_ending(url_host("url")).alias("_ending"))
        .agg(F.count("*").alias("_seen"), ((F.sum("blocked") + base_rate) / (F.count("*") + 1)).alias("_rate"))
        .checkpoint()
    )
    model = UrlModel(endings, float(base_rate), None)
    examples = rows.filter("half = 1")
    if examples.select("blocked").distinct().count() == 2:
        trees = GBTClassifier(featuresCol="_vector", labelCol="blocked", predictionCol="_class", maxIter=15, maxDepth=3, stepSize=0.3, seed=5)
        trees = trees.setProbabilityCol("_probability").setRawPredictionCol("_margin")
        model.trees = trees.fit(model.features(examples, "url").select("_vector", "blocked").coalesce(2))
    return model


def judge_urls(df: DataFrame, labelled: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """Add host, path, rule, block_score and verdict to every row (columns of
    those names are replaced). The longest fitting rule decides; without one,
    URLs that more likely than not should be blocked are."""
    scored = fit_url_model(labelled).score(df.drop("host", "path", "rule", "verdict"), url)
    placed = scored.withColumn("host", url_host(url)).withColumn("path", url_path(url))
    judged = placed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    ruled = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule")) if rules else F.lit(None)
    own = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(ruled, own))
