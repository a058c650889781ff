"""Judge web addresses by host rules and by a weighted vocabulary of unwanted terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Each entry lists the forms of one term, parted by spaces.
#: One of these rejects an address.
STRICT_TERMS = (
    "porn", "porno pornos", "xxx", "hentai", "camgirl camgirls", "escorts", "milf milfs", "upskirt upskirts",
    "sportsbook sportsbooks", "link-farm link-farms linkfarm linkfarms", "warez", "adserver adservers", "popunder popunders")
#: One of these in the host name rejects an address: there it says what the site is for, in a path only what a page is about.
HOST_TERMS = (
    "bets", "betting", "bookie bookies", "bookmaker bookmakers", "casino casinos", "gambling", "jackpot jackpots", "lotto",
    "poker", "roulette", "slots", "wager wagers wagering",
    "erotic erotica", "nude nudes", "sexcam sexcams", "sexy", "stripper strippers",
    "cialis", "levitra", "pills", "steroids", "tramadol", "viagra", "xanax",
    "backlink backlinks", "spam spammer spammers",
    "ads", "adclick adclicks", "adservice adservices", "advert adverts", "clicktrack clicktracker clicktracking")
#: Each of these is harmless alone; several different ones reject an address.
SOFT_TERMS = (
    "bet bets", "betting", "blackjack", "bookie bookies", "bookmaker bookmakers", "casino casinos", "gambling", "jackpot jackpots",
    "poker", "roulette", "slots", "wager wagers wagering",
    "adult adults", "dating", "erotic erotica", "fetish fetishes", "nude nudes", "sex", "sexy", "stripper strippers",
    "cheap", "cialis", "levitra", "pills", "tramadol", "viagra", "xanax", "torrent torrents")
HOST = re.compile("://([^/?#]*)")
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z lower-cased; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule (host and path in one text) that fits, else null.

    A rule fits its host and all subdomains of it where the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits.append(F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...], host: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    by_strict, by_soft, by_host = ({form: term for term in terms for form in term.split()} for terms in (strict, soft, host))
    for form, term in (by_host | by_strict | by_soft).items():
        found.add_word(form, (form, term, form in by_strict, form in by_soft, form in by_host))
    found.make_automaton()
    return found


def term_hits(address: str, automaton) -> tuple[int, int]:
    """Numbers of different strict and soft terms that stand alone, not inside a longer word or number.

    Terms that reject a host count as strict in the host name.  Forms of one term count once.
    """
    host = HOST.search(address)
    host_start, host_end = host.span(1) if host else (0, 0)
    hits: dict[str, bool] = {}
    for end, (form, term, strict, soft, of_host) in automaton.iter(address):
        start = end - len(form) + 1
        if not (start and address[start - 1].isalnum()) and not address[end + 1 : end + 2].isalnum():
            rejects = strict or (of_host and host_start <= start and end < host_end)
            if rejects or soft:
                hits[term] = hits.get(term, False) or rejects
    n_strict = sum(hits.values())
    return n_strict, len(hits) - n_strict


def vocabulary_hits(address: Column, strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
                    host: Sequence[str] = HOST_TERMS) -> Column:
    """Struct (strict, soft) of different terms in an address, found in one pass by an Aho-Corasick automaton.

    Null and empty addresses hold none.
    """
    strict, soft, host = tuple(strict), tuple(soft), tuple(host)

    @F.arrow_udf("strict int, soft int")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _automaton(strict, soft, host)
        for addresses in batches:
            hits = [term_hits((a or "").lower(), automaton) for a in addresses.to_pylist()]
            columns = list(zip(*hits)) or [[], []]
            yield pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], names=["strict", "soft"])

    return count(address)


def unwanted(hits: Column, soft_limit: int = 2) -> Column:
    """One strict term, or ``soft_limit`` different soft ones."""
    return (hits["strict"] >= 1) | (hits["soft"] >= soft_limit)
