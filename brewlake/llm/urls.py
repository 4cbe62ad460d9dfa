"""URL filtering: allow and block rules, and a small classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
SLOTS = 2**14
GRAM_LENGTHS = (3, 4, 5)
#: The log odds that a URL of which no n-gram is known is to be blocked.
UNKNOWN = -1.0

#: Made-up site names and paths of the kinds that are to be blocked: gambling, adult, pharmacy spam,
#: advertising and tracking, scams, malware and pirated software.
BLOCKED_NAMES = """
royal-casino casinoparadise luckycasino24 vegas-slots slotsmania megajackpot jackpotcity777 pokerkings online-poker-room
roulette-live bet4goals sportsbetting-tips betmaster nobetlimit bingobonus blackjackvip gambling-hub freespins-daily
betting-odds-pro livebets24 pornhive free-porn-clips hotpornvideos sexcams-live sexdating-now sexyteens xxxmovies xxx-gallery
nudegirls nude-celebs escorts-city eroticstories hentai-world milfdates camgirls-online adultvideos adult-dating fetish-club
buy-viagra viagra-online cialis-shop cheapmeds discount-pills dietpills-now pillstore rx-no-prescription steroids-direct
weightloss-miracle adserver adclicks popup-ads clicktracker ads-delivery trackingpixel adtraffic banner-ads bannerexchange
adnetwork-media free-iphone-winner win-prizes-now getrichquick easy-money-online fastcash-loans payday-loans-now crypto-doubler
bitcoin-giveaway replica-watches fake-rolex cheap-handbags-outlet spam-mailer bulk-email-lists seo-backlinks-cheap
free-downloads-crack crackedsoftware keygen-serials warezworld torrent-warez free-movies-stream malware-drop trojan-kit
phishing-login account-verify-secure virus-alert-fix
""".split()
BLOCKED_PATHS = (
    "", "/", "/bonus/free-spins", "/join-now.html", "/videos/xxx/page4", "/order/viagra-100mg", "/click.php", "/ads/banner/468x60.js",
    "/download/crack-keygen.exe", "/slots/jackpot", "/live-sex/cams", "/claim-your-prize",
)
#: Made-up names and paths of ordinary sites, some with words that look like those above.
ORDINARY_NAMES = """
riverside-library stadtbibliothek-lindental cityhospital northfield-school westbrook-college university-press physics-institute
museum-of-glass kunstmuseum-altstadt musee-des-arts biblioteca-central ayuntamiento-villanueva mairie-saint-loup
gemeinde-oberdorf county-council essex-walks middlesex-history sussexgardens daily-courier morningherald evening-gazette
thelocalpost nachrichten-heute lejournalregional noticias-del-valle weather-service wetterdienst-nord meteo-alpes
openstreetatlas hiking-trails mountain-club bergwandern radreisen cycle-tracks running-club footballarchive chess-academy
rowing-association tennisverein gardeners-almanac botanic-garden seedcatalogue orchard-notes beekeepers birdwatching
veterinary-clinic family-doctor dentistry-today pharmacology-review nursing-journal adult-education-centre publichealth
cookbook-corner grandmas-recipes rezeptwelt cuisine-facile recetas-caseras bakery-on-the-hill coffee-roasters teahouse
brewery-guide winegrowers cheesemakers fishmarket python-notes learn-statistics math-lectures compiler-blog linux-handbook
database-weekly opensource-foundation electronics-lab robotics-workshop astronomy-club geology-maps ocean-research
climate-data history-of-science medieval-manuscripts archive-of-letters poetry-review shortstories bookshop-am-markt
children-books theatre-royal opera-house filmfestival jazzconcerts guitar-lessons violin-makers choir-society photo-journal
architecture-forum carpentry-tips home-repair knitting-patterns furniture-design railway-timetable ferry-lines airport-info
travel-diaries hotel-seeblick camping-du-lac consumer-advice legal-aid tax-office pension-fund savings-bank insurance-guide
job-centre parliament-records election-results refugee-help firebrigade charity-shop church-parish betterhomes bethel-church
additive-manufacturing addison-quarterly cockpit-simulator analysis-weekly scunthorpe-notes grapefruit-farm
""".split()
ORDINARY_PATHS = (
    "", "/", "/about", "/news/2021/03/council-meeting", "/en/articles/1542", "/de/seite/27.html", "/fr/histoire/", "/es/noticias/88",
    "/docs/install.html", "/recipes/apple-cake", "/opening-hours", "/blog/post-12",
)
#: Beginnings and ends of hosts, and paths, that both kinds have alike; without a path, the kind's own are used.
PLACES = (
    ("www.", ".com", None), ("", ".org", "/page/12"), ("blog.", ".net", "/en/7/"), ("m.", ".example.com", "/index.html"),
    ("", ".de", None), ("www.", ".example.org", ""), ("shop.", ".info", "/de/31.html"), ("", ".example.net", "/fr/205"),
)


def example_urls() -> pd.DataFrame:
    """The labelled training table: ``host``, ``path``, ``blocked``; each name in all places."""
    kinds = ((BLOCKED_NAMES, BLOCKED_PATHS, 1), (ORDINARY_NAMES, ORDINARY_PATHS, 0))
    return pd.DataFrame(
        [
            (before + name + after, paths[(i + k) % len(paths)] if path is None else path, label)
            for names, paths, label in kinds
            for i, name in enumerate(names)
            for k, (before, after, path) in enumerate(PLACES)
        ],
        columns=["host", "path", "blocked"],
    )


def gram_slots(host: str, path: str) -> np.ndarray:
    """The distinct slots of the character n-grams of host and path; each part has its own n-grams."""
    grams = {
        f"{part}{text[i : i + n]}"
        for part, text in (("h", f"^{host}$"), ("p", f"^{path}$"))
        for n in GRAM_LENGTHS
        for i in range(len(text) - n + 1)
    }
    return np.fromiter({xxhash.xxh32_intdigest(g.encode("utf-8", "replace")) % SLOTS for g in grams}, np.int64)


def fit_url_model(examples: pd.DataFrame, steps: int = 1000, rate: float = 0.1, penalty: float = 1e-4) -> np.ndarray:
    """Weights of the regularised logistic regression, the last is the constant.

    Classes count by what is at stake, not by their examples: ordinary URLs, which are commoner,
    twice.  The constant is set: a URL of unknown n-grams is to be allowed.
    """
    slots = [gram_slots(h, p) for h, p in zip(examples["host"], examples["path"], strict=True)]
    row = np.repeat(np.arange(len(slots)), [len(s) for s in slots])
    column = np.concatenate(slots)
    label, weights = examples["blocked"].to_numpy(), np.zeros(SLOTS + 1)
    weights[-1] = UNKNOWN
    share = np.where(label == 1, 1 / 3 / max(1, label.sum()), 2 / 3 / max(1, (1 - label).sum()))
    for _ in range(steps):
        score = np.bincount(row, weights[column]) + weights[-1]
        error = (1 / (1 + np.exp(-score)) - label) * share
        weights[:-1] -= rate * (np.bincount(column, error[row], SLOTS) + penalty * weights[:-1])
    return weights


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path; both empty for null or a text without ``://``."""
    after = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^([^/?#]*)", 1)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def longest_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """A struct ``rule``, ``verdict`` of the longest of ``rules`` that fits columns host and path; else null.

    A rule is a verdict and a host followed by a path.  It fits that host and its subdomains where
    the path starts with the rule's.  Of equally long rules that fit, the last given is taken.
    """
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(slash + path))
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], examples: pd.DataFrame | None = None,
    id_col: str = "page_id", url_col: str = "url",
) -> DataFrame:
    """Whether each row's URL is allowed or blocked, and by which rule.

    Returns ``id_col``, ``host``, ``path``, ``rule`` (null where none fits), ``verdict`` and
    ``score``, the classifier's probability that the URL is to be blocked.  The longest fitting
    rule decides; else a score of at least one half blocks.  A null URL and one without ``://``
    have an empty host and path, which the classifier judges like any other.  Only the two named
    columns are read.
    """
    weights = fit_url_model(example_urls() if examples is None else examples)
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def blocked(hosts: pd.Series, paths: pd.Series) -> pd.Series:
        found = [gram_slots(h, p) for h, p in zip(hosts, paths, strict=True)]
        total = np.array([shared.value[s].sum() for s in found], float)
        return pd.Series(1 / (1 + np.exp(-total - shared.value[-1])))

    urls = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    host, path = host_and_path(F.col("url"))
    parts = urls.select(id_col, host.alias("host"), path.alias("path"))
    judged = parts.withColumns({"ruled": longest_rule(rules), "score": blocked("host", "path")})
    by_score = F.when(F.col("score") >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(
        id_col, "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", by_score).alias("verdict"), "score",
    )
