"""Allow and block addresses by rules, and carry blocks over to aliases of an address.

Redirects and canonical links say that two addresses are one page. Connected components
over those links group the aliases; a block of one holds for all, unless a rule allows the
address itself or any of its aliases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm.common import materialize
from velocast.llm.components import connected_components
from velocast.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains and every path that starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

#: Query parameters that say where a visitor came from and not what is shown.
TRACKING = r"(?i)(^|&)(utm_[a-z]+|ref|fbclid|gclid)=[^&]*"

CANONICAL_LINK = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty where there is none."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def url_host(url: Column) -> Column:
    """The host, A-Z lower-cased (other letters stay); empty for null or no ``://``."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path from the host to ``?`` or ``#``; empty for null or no ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """One spelling for an address: no scheme, fragment, tracking or trailing slash.

    Null for an address without a host, which has no aliases.
    """
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), "^&+", "")
    host = url_host(url)
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), "/+$", ""),
                                       F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def match_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest fitting rule as a struct (rule, verdict), null where none fits."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        hit = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        fits = F.when(hit, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(fits)
    return fits


def _without_dots(path: Column) -> Column:
    """``path`` (with a leading slash) after its ``.`` and ``..`` steps are taken."""
    def step(done: Column, part: Column) -> Column:
        return (F.when(part == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
                .when(part == ".", done).otherwise(F.concat(done, F.array(part))))

    parts = F.split(F.substr(path, F.lit(2)), "/")
    whole = F.concat(F.lit("/"), F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/"))
    return F.when(path.rlike(r"/\.\.?(/|$)"), whole).otherwise(path)


def resolve_link(base: Column, target: Column) -> Column:
    """The whole address of a link ``target`` on the page ``base``.

    A target with a scheme stays as it is. Else it starts from the host (``/...``), from the page itself
    (``?...`` or ``#...``) or from the page's folder. Null where ``base`` has no host to start from.
    """
    page = F.when(url_host(base) != "", F.concat(F.lit("http://"), url_host(base)))
    name = F.regexp_extract(target, "^[^?#]*", 0)
    rest = F.substr(target, F.length(name) + 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(url_path(base), "^.*/", 0), F.lit("")), F.lit("/"))
    query = F.regexp_extract(_after_scheme(base), r"^[^?#]*(\?[^#]*)", 1)
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(page, _without_dots(name), rest))
            .when(target.startswith("#"), F.concat(page, url_path(base), query))
            .when(name == "", F.concat(page, url_path(base), rest))
            .otherwise(F.concat(page, _without_dots(F.concat(folder, name)), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and refresh redirects of ``pages`` (url, html) as (source, target).

    Targets are made whole by ``resolve_link``; those that can't be are left out.
    """
    html = F.coalesce("html", F.lit(""))
    targets = F.array(*(F.regexp_extract(html, p, 1) for p in (CANONICAL_LINK, REFRESH)))
    found = pages.select(F.col("url").alias("source"), F.explode(targets).alias("target")).filter("target <> ''")
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return found.select("source", resolve_link(F.col("source"), target).alias("target")).filter("target is not null")


def judge_urls(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge ``pages`` (page_id, url) by ``rules`` and by the aliases that ``links`` give.

    ``links`` (source, target) holds redirects and canonical links between addresses. Returns
    page_id, host, path, rule, verdict and inherited (the block came from an alias). A rule
    that fits an address decides for it. Otherwise the address is blocked if a rule blocks
    one of its aliases and none allows one, and is allowed in all other cases, null addresses
    included. Repeated rows keep their number.
    """
    url = F.col("url")
    judged = pages.select("page_id", "url", url_host(url).alias("host"), url_path(url).alias("path"))
    judged = judged.withColumn("match", match_rule(F.col("host"), F.col("path"), rules)).select(
        "page_id", "host", "path", "match.rule", F.col("match.verdict").alias("ruled"),
        address(url).alias("address"))
    judged = materialize(judged, "url-verdicts")
    both = links.select(F.struct("source", "target").alias("link"), F.explode(F.array("source", "target")).alias("url"))
    ends = links.select(address(F.col("source")).alias("a"), address(F.col("target")).alias("b"))
    aliases = connected_components(ends)
    # Link ends that were not captured as pages are judged as well: a block of theirs counts.
    outside = both.select(address(F.col("url")).alias("address"), match_rule(
        url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"].alias("ruled"))
    votes = judged.select("address", "ruled").unionByName(outside).filter("address is not null and ruled is not null")
    votes = votes.groupBy("address").agg(F.max(F.col("ruled") == "allow").alias("allowed"),
                                         F.max(F.col("ruled") == "block").alias("blocked"))
    # An address without links is a component of its own.
    whole = votes.join(aliases, F.col("address") == F.col("node"), "left").groupBy(
        F.coalesce("component", "address").alias("component")).agg(
        F.max("allowed").alias("allowed"), F.max("blocked").alias("blocked"))
    blocked = whole.filter("blocked and not allowed").select(F.col("component").alias("blocked_component"))
    open_ = (judged.filter("ruled is null").join(aliases, F.col("address") == F.col("node"), "left")
             .withColumn("component", F.coalesce("component", "address"))
             .join(blocked, F.col("component") == F.col("blocked_component"), "left"))
    inherited = F.col("blocked_component").isNotNull()
    return judged.filter("ruled is not null").select(
        "page_id", "host", "path", "rule", F.col("ruled").alias("verdict"), F.lit(False).alias("inherited")
    ).unionByName(open_.select(
        "page_id", "host", "path", "rule", F.when(inherited, "block").otherwise("allow").alias("verdict"),
        inherited.alias("inherited")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its address and its aliases."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, page_links(pages))
