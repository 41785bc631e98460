"""Allow or block web pages by their URL.

Explicit rules come first. Every other URL is judged by a logistic regression on the
character n-grams of its host and path, hashed to a fixed number of features and trained
on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightops.llm.shingles import mix, utf8_texts

FEATURES = 1 << 14
NGRAMS = (3, 4)

#: (host, path, verdict). A rule holds for the host, its subdomains and paths that start so.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Labelled URLs to learn from unless others are given, as host and path. All are invented.
#: First what readers look for: news, learning, public services, shops, communities.
ALLOWED_URLS = """
www.city-library.example.com/en/4410
news.example.org/en/science/2023/climate-report
docs.example.com/en/guide/12
university.example.org/research/papers/142
museum.example.net/en/exhibitions
kitchen-garden.example.com/fr/soupe-a-l-oignon
weather-report.example.org/forecast/tomorrow
encyclopedia.example.net/de/geschichte/mittelalter
blog.travel.example.com/es/viajes/madrid
forum.cycling.example.org/en/825
www.primary-school.example.net/lessons/maths
journal.example.com/en/371.html
health-advice.example.org/en/sleep
www.theatre.example.net/fr/2024/
parliament.example.com/debates/533
books.example.org/en/reviews/novel
m.football-club.example.com/es/6307
railway-timetable.example.net/de/5120/
open-data.example.org/datasets/population.csv
photos.nature-reserve.example.com/birds/heron
www.bakery.example.com/de/98
architecture.example.org/en/7713/
support.example.net/en/3056.html
wiki.example.com/Astronomy/Planets
www.hospital.example.org/departments/children
language-courses.example.net/de/kurse/anfang
music-school.example.com/fr/841
blog.mountain-hiking.example.org/en/2987
chess.example.net/es/12
www.town-council.example.com/minutes/2022/march
furniture.example.org/tables/oak
archive.example.net/en/1892/
science-podcast.example.com/en/77
www.garden-centre.example.org/seeds/tomato
law.example.com/en/statutes/section-9
m.cinema.example.net/es/cartelera
recipes.example.org/de/kartoffelsuppe
maps.example.com/region/coast
engineering.example.net/en/9034
www.art-gallery.example.org/painters/watercolour
community.example.com/questions/how-to-knit
farmers-market.example.net/fr/legumes
economics.example.org/papers/inflation.pdf
www.choir.example.com/en/6618.html
software.example.net/releases/4.2/notes
history-society.example.org/en/7240
m.recycling.example.com/en/139
bicycle-repair.example.net/fr/505
www.observatory.example.org/stars/catalogue
poetry.example.com/es/versos/otono
""".split()
#: Then what nobody wants in a corpus: advertising and tracking, adult content, gambling,
#: dubious medicine, loans, counterfeits, malware, fraud and pages made for search engines.
BLOCKED_URLS = """
ads.example.com/en/banner/71
adserver.example.net/ads/popup.js
ad-tracker.example.org/pixel/track
tracking.example.com/en/visitor/640
click-ads.example.net/de/3310
www.track-clicks.example.org/adtrack/id
m.best-ads.example.com/fr/ads/8
adult-video.example.org/en/live/402
www.adult-chat.example.com/adult/cams
xxx-movies.example.net/free/porn
x-rated.example.org/es/adult/19
free-porn.example.com/de/xxx/55
hot-singles.example.net/dating/adult
online-casino.example.org/bonus/free-spins
casino-jackpot.example.net/en/slots/630
poker-bets.example.com/casino/bonus
sports-betting.example.org/fr/bet/9
cheap-viagra.example.com/order/pills
pills-online.example.org/en/2206
buy-meds.example.net/es/cheap/44
diet-pills.example.com/miracle/weight-loss
www.cheap-drugs.example.org/no-prescription
payday-loans.example.com/apply/fast-cash
quick-cash.example.net/en/loans/7.html
replica-watches.example.org/cheap/luxury
fake-handbags.example.com/cheap/replica
free-download-crack.example.net/keygen/serial
malware-download.example.com/setup.exe
cracked-games.example.org/warez/torrent
phishing-login.example.org/verify/account
bank-verify.example.net/login/phishing
win-free-money.example.com/claim/prize
you-won.example.org/prize/claim-now
buy-followers.example.com/cheap/likes
spam-links.example.net/en/seo/1201
www.link-farm.example.org/de/518
content-farm.example.com/es/spam/93
m.mail-spam.example.net/fr/bulk
get-rich.example.org/crypto/free-money
""".split()


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """(host, path) of a URL column; both are empty if it is null or has no ``://``.

    The host is lower-cased for A-Z and keeps a port, the path ends before ``?`` and ``#``.
    """
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), upper, upper.lower())
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits; both are null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda rule: len(rule[0] + rule[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    return name, verdict


def ngram_features(texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) of every n-gram of every text, given as UTF-8 bytes."""
    lengths = np.array([len(text) for text in texts])
    joined = np.concatenate([*texts, np.zeros(max(NGRAMS), np.uint8)]).astype(np.uint64)
    number = np.repeat(np.arange(len(texts)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(number))
    rows, features = [], []
    for size in NGRAMS:
        starts = np.flatnonzero(left >= size)
        packed = np.full(len(starts), size, np.uint64)
        for k in range(size):
            packed = (packed << np.uint64(8)) | joined[starts + k]
        rows.append(number[starts])
        features.append((mix(packed) % np.uint64(FEATURES)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(features)


def train_weights(
    allowed: Sequence[str] = ALLOWED_URLS, blocked: Sequence[str] = BLOCKED_URLS, rounds: int = 5000
) -> np.ndarray:
    """Weights of the features, with the intercept last, by gradient descent with a small penalty."""
    rows, features = ngram_features([np.frombuffer(url.encode(), np.uint8) for url in (*allowed, *blocked)])
    used, column = np.unique(features, return_inverse=True)
    table = np.zeros((len(allowed) + len(blocked), len(used) + 1))
    np.add.at(table, (rows, column), 1)
    table /= np.maximum(np.sqrt((table**2).sum(axis=1, keepdims=True)), 1)
    table[:, -1] = 1
    label = np.repeat([0.0, 1.0], [len(allowed), len(blocked)])
    learned = np.zeros(len(used) + 1)
    for _ in range(rounds):
        error = 1 / (1 + np.exp(-(table @ learned))) - label
        learned -= 2.0 * (table.T @ error / len(label) + 1e-5 * learned)
    weights = np.zeros(FEATURES + 1)
    weights[np.append(used, FEATURES)] = learned
    return weights


def block_probabilities(texts: Sequence[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Chance that each URL, given as the bytes of host and path, should be blocked."""
    rows, features = ngram_features(texts)
    pairs, counts = np.unique(rows * FEATURES + features, return_counts=True)
    row = pairs // FEATURES
    length = np.sqrt(np.bincount(row, counts.astype(np.float64) ** 2, len(texts)))
    sums = np.bincount(row, counts * weights[pairs % FEATURES], len(texts))
    return 1 / (1 + np.exp(-(sums / np.maximum(length, 1) + weights[-1])))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    allowed: Sequence[str] = ALLOWED_URLS,
    blocked: Sequence[str] = BLOCKED_URLS,
) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_probability) of every page.

    Reads ``page_id`` and ``url``. ``verdict`` is that of the longest rule that fits;
    without one it is ``block`` if the model finds that more likely than not, else
    ``allow``. ``rule`` is null then. The model learns from ``allowed`` and ``blocked``,
    small lists of URLs given as host and path. A URL that is null or has no ``://`` has an empty
    host and path, which no rule fits. Repeated rows are each answered.
    """
    weights = train_weights(allowed, blocked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = block_probabilities(list(utf8_texts(batch.column("address"))), weights)
            yield batch.drop_columns(["address"]).append_column("block_probability", pa.array(chances))

    host, path = url_parts()
    known = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    addressed = known.withColumn("address", F.concat("host", "path"))
    judged = addressed.mapInArrow(run, "page_id long, host string, path string, block_probability double")
    guess = F.when(F.col("block_probability") > 0.5, "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, guess).alias("verdict"), "block_probability"
    )
