"""Decides which web addresses to crawl or keep: by rules first, else by a learned model.

The model is a logistic regression on hashed runs of characters of host and path, trained from a
small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Lengths of the character runs, and the number of slots they are hashed to.
GRAMS = (3, 4)
SLOTS = 1 << 15

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Labelled addresses, made up on reserved example domains: what the words of host and path mean counts.
UNWANTED = """
http://www.casino-royal.example.com/en/bonus
https://best-casino.example.net/slots/free-spins
http://online-poker-win.example.org/de/jackpot
https://m.bet-win-big.example.com/en/1288
http://lucky-slots.example.net/fr/casino/
https://roulette-win.example.org/es/4411
http://sports-betting-tips.example.com/odds
https://jackpot-casino.example.net/en/9921
http://cheap-pills.example.org/viagra-online
https://pharmacy-discount.example.com/cialis
http://buy-meds-cheap.example.net/en/pills
https://weight-loss-miracle.example.org/pills/311
http://xxx-videos.example.com/hot
https://adult-cams.example.net/live-sex
http://sexy-singles.example.org/dating/xxx
https://porn-tube.example.com/en/7712
http://free-crack-keygen.example.net/download
https://torrent-warez.example.org/full-crack
http://payday-loans-fast.example.com/apply
https://quick-cash-loans.example.net/no-credit-check
http://crypto-double-win.example.org/invest
https://replica-watches-cheap.example.com/rolex
http://win-free-iphone.example.net/claim-prize
https://casino-spins.example.org/en/3120.html
""".split()
WANTED = """
http://www.city-library.example.org/en/1204
https://news.example.com/politics/2024/budget
http://blog.example.net/de/4410
https://docs.example.org/guide/install.html
http://university.example.net/en/research/5512
https://www.museum.example.org/fr/collection
http://recipes.example.com/es/soup/88
https://history-notes.example.net/en/7781.html
http://weather.example.org/de/forecast
https://m.thegazette.example.com/en/3321
http://science-journal.example.net/fr/article/12
https://www.gardening.example.org/en/roses?page=2
http://travel-diary.example.com/es/5120
https://blog.thornton.example.net/en/2210/
http://school.example.org/de/lessons/17
https://maths-forum.example.com/en/thread/981
http://www.hospital.example.net/en/services
https://parliament.example.org/fr/debates/2201
http://openmaps.example.com/en/66.html
https://encyclopedia.example.net/en/volcano
http://m.theatre.example.org/es/9001
https://poetry.example.com/fr/3417
http://www.engineering.example.net/de/bridge/3
https://radio.example.org/en/programme/4
http://farmers-market.example.com/en/8123/
https://blog.another.example.net/es/640
http://courts.example.org/en/judgments/77.html
https://astronomy.example.com/de/9120
http://www.orchestra.example.net/fr/concerts
https://children-books.example.org/en/stories/12
http://statistics.example.com/en/tables/201
https://m.athletics.example.net/en/results/55
http://nature.example.org/es/birds/301
https://www.carpentry.example.com/de/oak
http://language-course.example.net/fr/lesson/9
https://old-letters.example.org/en/1871
""".split()


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled addresses as `url` and `blocked`."""
    rows = [(url, 1.0) for url in UNWANTED] + [(url, 0.0) for url in WANTED]
    return spark.createDataFrame(rows, "url string, blocked double").coalesce(1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host(url: Column) -> Column:
    """From behind the first `://` up to `/`, `?` or `#`, A-Z in small letters; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """From the end of the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _rule(rules: list[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`; null if none does."""
    found = []
    for rule, verdict in sorted(rules, key=lambda each: -len(each[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _grams(host: Column, path: Column) -> Column:
    """Runs of characters of host and path; digits are alike."""
    address = F.concat(F.lit("^"), F.regexp_replace(F.concat(host, F.lower(path)), "[0-9]+", "0"), F.lit("$"))

    def runs(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(address) - n + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.substr(address, i, F.lit(n)))

    return F.concat(*map(runs, GRAMS))


def train(labelled: DataFrame) -> PipelineModel:
    """A model of `blocked` (1 or 0) from the host and path of `url`."""
    rows = labelled.select("blocked", _grams(host(F.col("url")), path(F.col("url"))).alias("grams"))
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=SLOTS, binary=True)
    learner = LogisticRegression(labelCol="blocked", regParam=0.02, standardization=False, probabilityCol="chances")
    return Pipeline(stages=[hashed, learner]).fit(rows)


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]], labelled: DataFrame, key: str = "page_id", url: str = "url"
) -> DataFrame:
    """Per page: its key, `host`, `path`, the `rule` that decides or null, `block_chance` and `verdict`.

    A rule is a host and the start of a path, with `allow` or `block`; it holds for all subdomains, and
    the longest fitting one decides. All other addresses are blocked if the model gives blocking a
    chance of over one half. Null addresses, and those without `://`, have an empty host and path.
    """
    parts = pages.select(F.col(key), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    ready = parts.withColumns({"found": _rule(rules, F.col("host"), F.col("path")), "grams": _grams(F.col("host"), F.col("path"))})
    scored = train(labelled).transform(ready).withColumn("block_chance", vector_to_array("chances")[1])
    learned = F.when(F.col("block_chance") > 0.5, "block").otherwise("allow")
    return scored.select(
        key, "host", "path", F.col("found.rule").alias("rule"), "block_chance",
        F.coalesce("found.verdict", learned).alias("verdict"),
    )
