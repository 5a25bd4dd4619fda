"""Verdicts on URLs from pattern rules, without running every rule on every URL.

Each rule is a regular expression with literal tokens that any match must
contain.  The rule is indexed under the one that is rarest among the URLs; a
URL's tokens fetch the rules worth trying, and only those run."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and digits are tokens of their own, so that casino1 holds casino.
TOKEN = re.compile(r"[A-Za-z]+|[0-9]+")


@dataclass(frozen=True)
class UrlRule:
    """`pattern` is matched from the start of host + path.  `tokens` are whole
    runs of ASCII letters or of digits, in lower case, of every URL it matches."""

    name: str
    verdict: str
    pattern: str
    tokens: frozenset[str]


def host_rule(rule: str, verdict: str) -> UrlRule:
    """A rule like `example.net/en/`: the host with its subdomains, and all
    paths that start with the rule's path."""
    whole = re.sub(r"([A-Za-z]+|[0-9]+)$", "", rule)  # the last run may go on in a URL
    return UrlRule(rule, verdict, r"(?:[^/]*\.)?" + re.escape(rule), frozenset(t.lower() for t in TOKEN.findall(whole)))


def word_rule(words: str, verdict: str, host_only: bool = False) -> UrlRule:
    """A word, or hyphenated words, standing as a whole anywhere in the host or
    path, or in the host alone."""
    before = "[^/]*" if host_only else "(?s:.*)"
    pattern = rf"{before}(?<![A-Za-z])(?i:{re.escape(words)})(?![A-Za-z])"
    return UrlRule(words, verdict, pattern, frozenset(TOKEN.findall(words.lower())))


#: What the signs of a filter rule stand for; any other character stands for itself.
_SIGNS = {"*": "(?s:.*)", "^": r"(?:[^A-Za-z0-9_.%-]|$)"}


def filter_rule(line: str) -> UrlRule:
    """A rule in the syntax of the public filter lists of ad blockers.

    `||` stands for the start of a host or subdomain, a single `|` for the start or end
    of the address, `*` for any characters and `^` for a separator or the end.  `@@`
    makes it an exception, which allows what other rules block.  Letters match in either
    case.  Options behind `$` and rules on schemes are refused, as only host and path
    are looked at."""
    if "$" in line or "://" in line:
        raise ValueError(f"only host and path can be judged: {line!r}")
    body = line.removeprefix("@@")
    domain, start, end = body.startswith("||"), body.startswith("|"), body.endswith("|")
    inner = body.strip("|")
    before = r"(?:[^/]*\.)?" if domain else "" if start else "(?s:.*)"
    pattern = before + "(?i:" + "".join(_SIGNS.get(c, re.escape(c)) for c in inner) + ")" + (r"\Z" if end else "")
    # A run is whole in every URL if the rule fixes what stands on both its sides.
    fixed = ("^" if start else "*") + inner + ("^" if end else "*")
    whole = [found[0].lower() for found in TOKEN.finditer(fixed) if "*" not in (fixed[found.start() - 1], fixed[found.end()])]
    return UrlRule(line, "allow" if body != line else "block", pattern, frozenset(whole))


#: Words that hardly stand in the address of a page worth training on.
JUNK_WORDS = """
onlinecasino onlinecasinos slotmachines sportsbook sportsbooks freebets freespins togel videopoker
viagra cialis levitra kamagra xanax tramadol phentermine
porn porno pornos xxx hentai camgirl camgirls sexcam sexcams livesex nsfw onlyfans
payday paydayloan paydayloans warez keygen keygens adserver adservers popunder popunders clickbait
""".split()

#: Words that name the trade of a whole site, but in a path may be the subject
#: of an ordinary page, such as /wiki/Spam.
JUNK_HOST_WORDS = """
casino casinos roulette blackjack baccarat jackpot jackpots poker slots bingo lotto
bet bets betting bookmaker bookmakers wager wagers gamble gambler gambling
pill pills meds drugstore dietpills slimming
ad ads advert adverts adclick adtrack adtracker adnetwork popup popups clicks
adult adults sex sexy erotic erotica nude nudes webcams escort escorts fetish hookups
spam spammer spammy linkfarm contentfarm backlinks
replica replicas counterfeit cashadvance torrents
""".split()

#: Subjects that only two words together give away in a path.
JUNK_PHRASES = "online-casino free-casino cheap-pills replica-watches essay-writing adult-webcam crack-download".split()

#: Hosts on which such a word has another sense, or is what the site helps against.
PLAIN_PHRASES = """
ad-hoc adult-education adult-learning adult-literacy adult-care sex-education sex-ed
gambling-addiction gambling-help gambling-support problem-gambling responsible-gambling
anti-spam spam-filter spam-protection ad-blocker ad-block pill-reminder bingo-cards poker-face
""".split()

#: Adverts and link farms by where they lie, in the syntax of filter lists.
FILTER_LINES = """
||ads.*/banner/
||click.*/redirect/
/banner-ads/*.gif|
/affiliate-links/*/out/
/wp-content/*/casino-bonus/
/user-profile/*/buy-followers/
/guestbook/*/free-ringtones/
""".split()

#: Gambling, pills, adverts, adult and spam pages, which flood crawls and have no
#: training value.
SPAM_RULES = (
    *(word_rule(words, "block") for words in (*JUNK_WORDS, *JUNK_PHRASES)),
    *(word_rule(word, "block", host_only=True) for word in JUNK_HOST_WORDS),
    *(word_rule(words, "allow", host_only=True) for words in PLAIN_PHRASES),
    *map(filter_rule, FILTER_LINES),
)


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Add `host` (ASCII lower case) and `path`; both are empty without `://`."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return urls.withColumns({"host": host, "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def _tokens(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit("[a-z]+|[0-9]+"), F.lit(0)))


def token_counts(urls: DataFrame, tokens: Iterable[str]) -> dict[str, int]:
    """In how many URLs each token of the rules stands; one row per token
    reaches the driver."""
    wanted = F.array(*[F.lit(t) for t in sorted(tokens)])
    found = urls.select(F.explode(F.array_intersect(_tokens(F.concat("host", "path")), wanted)).alias("token"))
    return {row["token"]: row["count"] for row in found.groupBy("token").count().collect()}


class RuleIndex:
    def __init__(self, rules: Sequence[UrlRule], counts: dict[str, int]):
        self._by_token: dict[str, list[tuple[re.Pattern, UrlRule]]] = defaultdict(list)
        for rule in rules:
            if not rule.tokens:
                raise ValueError(f"rule {rule.name!r} has no literal token to index it by")
            rarest = min(rule.tokens, key=lambda token: (counts.get(token, 0), token))
            self._by_token[rarest].append((re.compile(rule.pattern), rule))

    def matches(self, address: str) -> list[UrlRule]:
        tokens = {token.lower() for token in TOKEN.findall(address)}
        return [rule for token in tokens & self._by_token.keys() for pattern, rule in self._by_token[token] if pattern.match(address)]


def judge_urls(urls: DataFrame, host_rules: Sequence[UrlRule], pattern_rules: Sequence[UrlRule] = SPAM_RULES, key: str = "page_id") -> DataFrame:
    """`key`, host, path, rule, verdict and pattern_rule for each row of `urls`.

    The longest host rule that fits decides.  Without one, a fitting pattern
    rule does (one that allows before one that blocks, then the longest, ties by
    name), named in `pattern_rule`; else the URL is allowed.  A NULL URL, or one without `://`, has an empty host and path
    and is allowed.  Repeated rows are judged alike, and other columns ignored."""
    named = {rule.name for rule in host_rules}
    rules = [*host_rules, *pattern_rules]
    split = with_host_and_path(urls.select(F.col(key).alias(key), "url"))
    index = RuleIndex(rules, token_counts(split, frozenset().union(*(rule.tokens for rule in rules))))

    def judge(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        longest = lambda found: max(found, key=lambda rule: (rule.name not in named and rule.verdict == "allow", len(rule.name), rule.name), default=None)
        for frame in frames:
            found = [index.matches(address) for address in frame["host"] + frame["path"]]
            hosts = [longest(rule for rule in fits if rule.name in named) for fits in found]
            patterns = [longest(rule for rule in fits if rule.name not in named) for fits in found]
            frame["rule"] = [rule and rule.name for rule in hosts]
            frame["verdict"] = [(host or other).verdict if host or other else "allow" for host, other in zip(hosts, patterns)]
            frame["pattern_rule"] = [rule and rule.name for rule in patterns]
            yield frame

    kind = split.schema[key].dataType.simpleString()
    return split.select(key, "host", "path").mapInPandas(judge, f"`{key}` {kind}, host string, path string, rule string, verdict string, pattern_rule string")
