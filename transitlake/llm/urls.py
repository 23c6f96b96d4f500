"""URL rules that reach aliases: redirects and canonical links make addresses equivalent.

Everything here is a DataFrame expression; aliases are joined by distributed
connected components.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.storage import settled

#: (verdict, host, start of the path); a rule also covers all subdomains of its host.
Rule = tuple[str, str, str]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, lower-cased; empty without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """The path with its leading slash, without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule (host and path together) that fits, as a struct; null if none does."""
    ordered = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    known = F.array(*[F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path"))
                      for v, h, p in ordered])
    return F.get(F.filter(known, lambda r: ((host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"])))
                          & F.startswith(path, r["path"])), F.lit(0))


def address(url: Column) -> Column:
    """What identifies a page: host, path and query, without scheme and fragment."""
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*[^?#]*(\?[^#]*)", 1)
    return F.concat(url_host(url), url_path(url), query)


def _without_dots(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps taken."""
    steps = F.split(path, "/")
    taken = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done).when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.array_append(done, step)))
    return F.concat(F.array_join(taken, "/"), F.when(F.element_at(steps, -1).isin(".", ".."), "/").otherwise(""))


def resolved(target: Column, base: Column) -> Column:
    """A link target as an absolute URL, as seen from the page ``base``."""
    root = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    path, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(url_path(base), r"(?s)^/(.*/)?", 1))
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
            .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(base, "^([^:/?#]+:)//", 1), target))
            .when(F.startswith(target, F.lit("#")), base)
            .when(F.startswith(target, F.lit("?")), F.concat(root, url_path(base), target))
            .when(F.startswith(target, F.lit("/")), F.concat(root, _without_dots(path), rest))
            .otherwise(F.concat(root, _without_dots(F.concat(folder, path)), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical-link edges that pages declare: columns ``url`` and ``target``.

    Reads ``<link rel=canonical href=...>`` and ``<meta http-equiv=refresh
    content="...url=...">``. Relative targets start from the page's ``<base
    href=...>`` or else from its own URL.
    """
    declared = pages.where(F.col("html").rlike("(?i)canonical|http-equiv")).select("url", F.regexp_extract(
        "html", r"(?is)<base\s[^>]*?\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1).alias("base"), F.explode(
        F.expr(r"""regexp_extract_all(html, '(?is)<(?:link|meta)\\s[^>]*>', 0)""")).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"(?is)^<link.*\brel\s*=\s*[\"']?canonical\b"), F.regexp_extract(
        "tag", r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    refresh = F.when(F.col("tag").rlike(r"(?is)^<meta.*\bhttp-equiv\s*=\s*[\"']?refresh\b"), F.regexp_extract(
        "tag", r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    found = declared.select("url", "base", F.coalesce(canonical, refresh).alias("target")).where("target != ''")
    base = F.when(F.col("base") != "", resolved(F.col("base"), F.col("url"))).otherwise(F.col("url"))
    return found.select("url", resolved(F.col("target"), base).alias("target")).where("instr(target, '://') > 0")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """The verdict on every page's URL: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``.

    A page's own rule decides first. Otherwise the rules of its aliases do,
    that is of all addresses that redirect and canonical links (``url``,
    ``target``) connect to it, however many steps away: an allow rule anywhere
    among them wins over block rules. Pages without either get ``default``. A
    null URL, or one without ``://``, has an empty host and path, fits no rule
    and has no aliases.
    """
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
    edges = settled(links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b"),
                                 "url", "target").where("a != '' and b != ''"), "page-links")
    roots = connected_components(edges.select("a", "b"))
    ends = edges.select("a", "url").union(edges.select("b", "target")).toDF("node", "url").distinct()
    ends = ends.withColumn("own", fitting_rule(url_host(F.col("url")), url_path(F.col("url")), rules))
    decided = ends.where("own is not null").join(roots, "node").groupBy("root").agg(
        F.min("own.verdict").alias("spread"))  # "allow" sorts before "block"
    aliases = roots.join(decided, "root").select("node", "spread")
    judged = judged.withColumn("node", address(F.col("url")))
    return judged.join(aliases, "node", "left").select(
        "page_id", "host", "path", F.concat("own.host", "own.path").alias("rule"),
        F.coalesce("own.verdict", "spread", F.lit(default)).alias("verdict"))
