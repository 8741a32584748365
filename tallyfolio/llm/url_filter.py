"""Allow or block pages based on their URL and its aliases.

Redirects and canonical links form an alias graph whose connected components are groups of equivalent URLs. Blocking
any URL blocks its whole group. An explicit allow takes precedence: an allowed URL is never blocked and does not
propagate blocks. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    when,
)

from tallyfolio.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    RuleList,
    Rules,
    RuleTable,
    lower_host,
)
from tallyfolio.operators.components import connected_components
from tallyfolio.operators.lookup import Lookup
from tallyfolio.storage.scratch import materialize

_URL_PATTERN = r"(?s)://([^/?#]*+)([^?#]*+)([^#]*+)"
# (tag pattern, URL pattern) pairs for the HTML tags that declare an alias: canonical links and meta refreshes.
_IMPLIED_LINK_PATTERNS = (
    (
        r"""(?i)<link\s[^<>]*?\brel\s*=\s*["']?canonical\b[^<>]*""",
        r"""(?i)\shref\s*=\s*["']?\s*([^\s"'>]+)""",
    ),
    (
        r"""(?i)<meta\s[^<>]*?\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*""",
        r"""(?i)\burl\s*=\s*["']?([^\s"'>]+)""",
    ),
)
_MIRROR_SUBDOMAIN_PATTERN = r"^(?:www|m|amp)\.(?=[^./]+\.)"
_TRACKING_PARAMETER_PATTERN = r"(?<=[?&])(?:utm_\w+|fbclid|gclid)=[^&]*&?"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    redirects: DataFrame | None = None,
    implied_links: bool = True,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each input row.

    The longest matching rule wins, and allow beats block on a tie. If no rule matches, a page is blocked if it has
    a blocked alias (the lexicographically smallest is reported) and allowed otherwise. For more than a few hundred
    rules, pass ``rules`` as a DataFrame with the columns ``verdict``, ``host`` and ``path``.

    Aliases come from the canonical links and refresh tags in ``html``, and from ``redirects``, which has the columns
    ``source`` and ``target``. With ``implied_links``, each URL is also linked to its normalized form, without a
    ``www.``, ``m.`` or ``amp.`` subdomain, tracking parameters or trailing slash. Schemes and fragments are ignored.

    A null url, or one without ``://``, has an empty host and path and no aliases, and is allowed. Null html yields
    no aliases, a null ``page_id`` is passed through, and duplicate rows are preserved.
    """
    rules = RuleTable(rules) if isinstance(rules, DataFrame) else RuleList(rules)
    targets = [
        regexp_extract(regexp_extract("html", tag_re, 0), url_re, 1)
        for tag_re, url_re in _IMPLIED_LINK_PATTERNS
    ]
    parsed = materialize(
        pages.select(
            "page_id", *_parse_url(col("url")), array(*targets).alias("targets")
        )
    )
    parsed = parsed.withColumn("address", concat("host", "path", "query"))

    blocked = _find_blocked_aliases(
        _build_alias_edges(parsed.filter("host <> ''"), redirects, implied_links), rules
    )
    classified = Lookup(blocked, ["address"], broadcast=False).join(
        parsed.drop("targets")
    )
    classified = rules.apply(classified, col("host"), col("path"))
    inherited_block = when(col("ruling").isNull(), col("blocked_alias"))
    verdict = coalesce(
        "ruling.verdict", when(inherited_block.isNull(), ALLOW).otherwise(BLOCK)
    )
    return classified.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        inherited_block.alias("blocked_alias"),
    )


def _parse_url(url: Column) -> list[Column]:
    host, path, query = (
        regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
        for group in (1, 2, 3)
    )
    return [lower_host(host).alias("host"), path.alias("path"), query.alias("query")]


def _build_alias_edges(
    pages: DataFrame, redirects: DataFrame | None, implied_links: bool
) -> DataFrame:
    """Build (``address``, ``alias``) edges, with each URL formatted as host + path + query."""
    links = pages.select(
        "address", "host", "path", explode("targets").alias("target")
    ).filter("target <> ''")
    edges = links.select(
        "address", _resolve_link(col("target"), col("host"), col("path")).alias("alias")
    )
    if implied_links:
        normalized = regexp_replace(
            regexp_replace("address", _MIRROR_SUBDOMAIN_PATTERN, ""),
            _TRACKING_PARAMETER_PATTERN,
            "",
        )
        edges = edges.union(
            pages.select(
                "address", regexp_replace(normalized, r"^([^/]*/.*?)/?[?&]?$", "$1")
            )
        )
    if redirects is not None:
        edges = edges.union(
            redirects.select(
                *(concat(*_parse_url(col(name))) for name in ("source", "target"))
            )
        )
    return edges.filter("address <> alias AND address <> '' AND alias <> ''")


def _resolve_link(target: Column, host: Column, path: Column) -> Column:
    """Resolve a link target against the page's host and path."""
    target = replace(substring_index(target, "#", 1), lit("&amp;"), lit("&"))
    base_dir = regexp_replace(when(path == "", "/").otherwise(path), "/[^/]*+$", "/")
    absolute_url = (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:|^$"), target)
        .when(target.startswith("//"), concat(lit(":"), target))
        .when(target.startswith("/"), concat(lit("://"), host, target))
        .when(target.startswith("?"), concat(lit("://"), host, path, target))
        .otherwise(concat(lit("://"), host, _resolve_relative_path(base_dir, target)))
    )
    return concat(*_parse_url(absolute_url))


def _resolve_relative_path(base_dir: Column, target: Column) -> Column:
    """Append a relative path to ``base_dir``, resolving its leading ``./`` and ``../`` segments."""
    dot_segments = regexp_extract(target, r"^(?:\.\.?/)*+", 0)
    depth = greatest(
        regexp_count(base_dir, lit("/")) - regexp_count(dot_segments, lit(r"\.\./")),
        lit(1),
    )
    prefix = array_join(F.slice(split(base_dir, "/"), 1, depth), "/")
    return concat(prefix, lit("/"), substr(target, length(dot_segments) + 1))


def _find_blocked_aliases(edges: DataFrame, rules: Rules) -> DataFrame:
    """Return each ``address`` whose component contains a blocked URL, with the smallest one as ``blocked_alias``."""

    def apply_rules(df: DataFrame, address_col: str) -> DataFrame:
        return rules.apply(
            df,
            *(
                regexp_extract(address_col, "^([^/?]*)([^?]*)", group)
                for group in (1, 2)
            )
        )

    edges = materialize(edges.distinct())
    verdict = col("ruling.verdict")
    for endpoint in ("address", "alias"):
        edges = (
            apply_rules(edges, endpoint)
            .filter(~verdict.eqNullSafe(ALLOW))
            .drop("ruling")
        )
    members = connected_components(edges, broadcast=False)
    members = apply_rules(
        members.union(members.select("component", "component").distinct()), "node"
    )
    blocked_node = when(verdict == BLOCK, col("node"))
    groups = members.groupBy("component").agg(
        F.min(blocked_node).alias("blocked_alias"), count("*").alias("count")
    )
    blocked_groups = Lookup(
        groups.filter("blocked_alias IS NOT NULL"), ["component"], broadcast=False
    )
    blocked_members = blocked_groups.join(
        members, "inner", ["blocked_alias"], key_counts=blocked_groups.table
    )
    return blocked_members.select(col("node").alias("address"), "blocked_alias")
