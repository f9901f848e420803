"""URL filter: fixed rules first, then a logistic regression on character n-grams.

The regression learns from a small labelled table of URLs. Its features are
hashed character n-grams of host and path. Only DataFrame and ML-pipeline
operations are used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demand_engine.llm.texts import read_table

#: Host and path prefix -> verdict. A rule holds for its host and every subdomain.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Labelled URLs, invented for training: hosts of each kind with a usual path.
BLOCKED_HOSTS = (
    "casino-online.example", "best-casino.example", "win-casino-now.example", "poker-bets.example",
    "sports-bets.example", "free-bets-win.example", "bet-win.example", "lottery-win.example", "slots-win.example",
    "cheap-meds.example", "pills-online.example", "cheap-pills-shop.example", "buy-pills.example",
    "cheap-watches.example", "replica-cheap.example", "adult-video.example", "adult-cams.example", "xxx-adult.example",
    "x-rated.example", "spam-links.example", "link-farm.example", "content-farm.example", "spam-blog.example",
    "ads-server.example", "ads-click.example", "click-track.example", "pixel-track.example", "popup-ads.example",
    "payday-loans.example", "free-money.example", "free-prizes.example", "crack-keygen.example",
)
ALLOWED_HOSTS = (
    "news.example", "www.library.example", "blog.garden.example", "m.weather.example", "museum.example",
    "history.example", "www.university.example", "science.example", "recipes.example", "blog.travel.example",
    "theatre.example", "forum.python.example", "docs.software.example", "www.city-council.example", "health.example",
    "school.example", "m.radio.example", "www.orchestra.example", "river-trust.example", "books.example",
    "cinema.example", "blog.kitchen.example", "wiki.example", "maths.example", "www.hospital.example",
    "nature.example", "m.sports.example", "art-gallery.example", "law.example", "www.parliament.example",
    "training.example", "another.example", "thinking.example", "weather-station.example", "bread.example",
    "together.example", "northern.example", "www.ratings.example", "blog.stories.example", "mountain.example",
)
PATHS = ("/en/12", "/fr/345.html", "/de/678/", "/es/9")
FEATURES = 1 << 14


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 0)
    part = lambda i: F.regexp_extract(rest, r"(?s)^.*?://([^/?#]*)([^?#]*)", i)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), upper, upper.lower()), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
    return F.coalesce(*[F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))],
                      F.lit(None).cast("string"))


def ngrams(host: Column, path: Column, shortest: int = 3, longest: int = 5) -> Column:
    """Character n-grams of ``^host`` and of ``path$``, each marked with its part."""
    def of(text: Column, mark: str, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
    parts = ((F.concat(F.lit("^"), host, F.lit("/")), "h:"), (F.concat(path, F.lit("$")), "p:"))
    return F.flatten(F.array(*[of(t, m, n) for t, m in parts for n in range(shortest, longest + 1)]))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: (url, label), label 1 for URLs to block."""
    rows = [F.struct(F.lit(f"http://{h}{p}").alias("url"), F.lit(float(y)).alias("label"))
            for y, hosts in ((1, BLOCKED_HOSTS), (0, ALLOWED_HOSTS)) for h in hosts for p in PATHS]
    return spark.range(1).select(F.inline(F.array(*rows)))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the regression to (url, label) rows; rows without a label are left out."""
    table = labelled.where("label is not null").select("label", ngrams(*host_and_path(F.col("url"))).alias("_grams"))
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
                           predictionCol="_predicted", regParam=0.01, maxIter=50),
    ]).fit(table)


def judge_urls(pages: DataFrame, model: PipelineModel, rules: dict[str, str] = RULES) -> DataFrame:
    """Add host, path, rule, verdict and block_score to rows with a ``url``.

    A rule's verdict wins; without one the model blocks from a probability of
    one half. Null urls and urls without ``://`` have an empty host and path and
    are judged like any other. Columns of these names are replaced.
    """
    host, path = host_and_path(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path})
    judged = judged.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules),
                                 "_grams": ngrams(F.col("host"), F.col("path"))})
    judged = model.transform(judged).withColumn("block_score", vector_to_array("_probability")[1])
    by_rule = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    by_model = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return (judged.withColumn("verdict", F.coalesce(by_rule, by_model))
            .drop("_grams", "_features", "_raw", "_probability", "_predicted"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, fit_url_model(labelled_urls(spark))).select(
        "page_id", "host", "path", "rule", "verdict", "block_score")
