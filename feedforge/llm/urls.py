"""URL filters: host and path rules, then a classifier of character n-grams.

Everything runs as DataFrame expressions and Spark ML transformers in the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Rules for a host and all its subdomains, for paths that start with the rule's.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

# Labelled URLs, made up for training: sites a corpus of prose avoids, and others.
BLOCKED_URLS = """
casino-royal.example.com/en/bonus  best-casino.example.net/play  www.online-casino.example.org/de/12
free-casino-spins.example.com/7  win-jackpot.example.net/en/5  big-win-slots.example.org/fr/4
slots-and-poker.example.com/join  poker-room.example.net/de/9  sports-bets.example.org/odds
bets-today.example.com/en/3  free-bet-tips.example.net/es/8  betting-odds.example.org/18
cheap-viagra.example.com/buy  discount-pills.example.net/order  online-pills.example.org/en/44
cheap-meds.example.com/fr/2  pharmacy-deals.example.net/cialis  diet-pills.example.org/es/6
adult-videos.example.com/watch  adult-chat.example.net/en/1  www.xxx-tube.example.org/22
free-porn.example.com/de/3  hot-sex-cams.example.net/live  x-rated.example.org/fr/17
nude-pics.example.com/9  escort-girls.example.net/city  adult-dating.example.org/en/30
spam-links.example.com/farm  link-farm.example.net/en/6  seo-spam.example.org/de/21
buy-backlinks.example.com/now  article-spinner.example.net/5  content-farm.example.org/es/14
payday-loans.example.com/apply  fast-cash-loan.example.net/en/2  easy-credit.example.org/fr/8
replica-watches.example.com/sale  fake-bags.example.net/de/4  cheap-shoes-outlet.example.org/en/9
warez-downloads.example.com/crack  free-keygen.example.net/7  torrent-movies.example.org/es/3
crypto-doubler.example.com/en/1  get-rich-quick.example.net/fr/6  free-money.example.org/13
""".split()
ALLOWED_URLS = """
www.city-news.example.com/en/politics  news.example.net/2023/05  daily-herald.example.org/fr/18
university.example.com/de/physics  library.example.net/catalogue  museum.example.org/es/visit
blog.travel-notes.example.com/en/33  blog.kitchen.example.net/recipes  www.garden-club.example.org/12
docs.software.example.com/manual  wiki.example.net/en/History  forum.example.org/de/44
www.hospital.example.com/fr/contact  school.example.net/timetable  council.example.org/en/7
weather.example.com/es/madrid  trains.example.net/de/fahrplan  theatre.example.org/fr/programme
m.football-results.example.com/en/2  science-journal.example.net/articles  history.example.org/es/27
www.bookshop.example.com/novels  music-school.example.net/en/15  orchestra.example.org/de/3
mountain-huts.example.com/fr/9  cycling.example.net/routes  birdwatch.example.org/en/61
blog.teaching.example.com/maths  research.example.net/papers/8  charity.example.org/es/5
bakery.example.com/de/brot  www.architect.example.net/fr/21  farmers-market.example.org/saturday
astronomy.example.com/en/moon  language-learning.example.net/es/4  parliament.example.org/debates
m.local-paper.example.com/de/72  chess-club.example.net/en/games  river-trust.example.org/fr/6
www.theatre-review.example.com/11  gallery.example.net/exhibitions  harbour.example.org/en/tides
therein.example.com/en/52  reading.example.net/fr/8  onward.example.org/de/90
handel.example.com/es/10  blog.winter.example.net/en/3  www.stone.example.org/fr/41
""".split()

# Hashed features; n-grams of these lengths.
FEATURES = 1 << 16
LENGTHS = (3, 4, 5)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting(rule: str, host: Column, path: Column) -> Column:
    domain, start = rule.split("/", 1)
    return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, null if none does."""
    ranked = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*[F.when(_fitting(rule, host, path), rule) for rule in ranked], F.lit(None).cast("string"))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: ``host``, ``path`` and ``label`` (1: block)."""
    rows = [(*url.split("/", 1), float(label)) for label, urls in ((1, BLOCKED_URLS), (0, ALLOWED_URLS)) for url in urls]
    return spark.createDataFrame([(host, "/" + path, label) for host, path, label in rows],
                                 "host string, path string, label double").coalesce(1)


def _letters(df: DataFrame) -> DataFrame:
    """Adds the characters of host and path, with their bounds marked."""
    whole = F.concat(F.lit("^"), "host", F.lit("$"), F.translate("path", _UPPER, _LOWER))
    return df.withColumn("letters", F.filter(F.split(whole, ""), lambda c: c != ""))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on a small table of ``host``, ``path`` and ``label``."""
    stages = []
    for n in LENGTHS:
        stages += [NGram(n=n, inputCol="letters", outputCol=f"grams_{n}")]
    grams = Pipeline(stages=stages).fit(_letters(labelled))
    learner = Pipeline(stages=[
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=50)])
    model = learner.fit(_joined(grams.transform(_letters(labelled))).select("grams", "label"))
    return PipelineModel([*grams.stages, *model.stages])


def _joined(df: DataFrame) -> DataFrame:
    return df.withColumn("grams", F.concat(*[f"grams_{n}" for n in LENGTHS]))


def judge(pages: DataFrame, model: PipelineModel, rules: dict[str, str] = RULES,
          id_column: str = "page_id", url_column: str = "url", threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every page.

    The longest rule that fits decides, else the classifier: ``block`` where its
    probability passes ``threshold``.  A url that is null or has no ``://`` has an empty
    host and path, which no rule fits.  Repeated rows each get a row.
    """
    url = F.col(url_column)
    parts = _letters(pages.select(F.col(id_column).alias("page_id"), host_of(url).alias("host"), path_of(url).alias("path")))
    for stage in model.stages[:len(LENGTHS)]:
        parts = stage.transform(parts)
    scored = _joined(parts)
    for stage in model.stages[len(LENGTHS):]:
        scored = stage.transform(scored)
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.element_at(F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]), F.col("rule"))
    score = vector_to_array("probability")[1]
    return scored.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule",
        F.coalesce(by_rule, F.when(score > threshold, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"))
