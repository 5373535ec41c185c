"""Host-name rules: a host's organisation domain and its live-map variant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second-level labels that make a two-letter country domain keep three labels.
GENERIC_SECOND_LEVEL = ["com", "net", "org", "edu", "gov", "mil"]
# Two-letter second-level label that does not keep three labels.
NOT_SECOND_LEVEL = "ub"
# Military sub-domains kept with three labels.
MILITARY_SECOND_LEVEL = ["af", "army", "navy"]
# Third-from-last labels of US domains that keep four labels.
US_FOURTH_LEVEL = ["k12", "lib", "cc", "tec"]

# A packed address label: four or more digit groups joined by '-' or '_',
# one more separator, then the organisation's name.
_PACKED_RE = r"^\d+(?:[-_]\d+){3,}[-_](.+)$"

# Host suffixes that the live-visitor map keeps whole as their own domain.
PRESENCE_OVERRIDE_SUFFIXES = [
    "brain.grub.org", "crawl.yahoo.net", "crawl8-public.alexa.com", "hanta.yahoo.com",
    "idle.eidetica.com", "morgue1.corp.yahoo.com", "msnbot.msn.com", "panchma.tivra.com",
    "tpiol.tpiol.com", "xs4.kso.co.uk", "zeus.nj.nec.com", "punch.purdue.edu",
    "san2.attens.net", "search.msn.com", "sac.overture.com", "66.237.109.194.ptr.us.xo.net",
    "67.108.223.130.ptr.us.xo.net", "67.106.152.131.ptr.us.xo.net",
]


def org_domain(host: Column, packed_keeps_suffix: bool = False) -> Column:
    """Organisation domain of a host name; '?' when the host has no dot.

    Keeps the last two labels, three for country domains with a two-letter
    or generic second level (and af/army/navy under mil), four for US
    k12/lib/cc/tec domains.  A two-label host whose first label is a packed
    address reduces to the name after it (plus the last label when
    ``packed_keeps_suffix``).
    """
    h = F.lower(host)
    labels = F.split(h, r"\.")
    n = F.size(labels)

    def from_end(k: int) -> Column:
        return F.try_element_at(labels, F.lit(-k))

    last, second, third = from_end(1), from_end(2), from_end(3)
    keep_three = (n >= 3) & (
        ((F.length(last) == 2) & (((F.length(second) == 2) & (second != NOT_SECOND_LEVEL))
                                  | second.isin(*GENERIC_SECOND_LEVEL)))
        | ((last == "mil") & second.isin(*MILITARY_SECOND_LEVEL)))
    keep_four = F.coalesce((last == "us") & third.isin(*US_FOURTH_LEVEL), F.lit(False))
    keep = F.when(keep_four, 4).when(keep_three, 3).otherwise(2)
    start = F.greatest(n - keep + 1, F.lit(1))
    kept = F.array_join(F.slice(labels, start, keep), ".")
    packed_name = F.regexp_extract(second, _PACKED_RE, 1)
    packed = (n == 2) & (packed_name != "")
    packed_value = F.concat(packed_name, F.lit("."), last) if packed_keeps_suffix else packed_name
    domain = F.when(packed, packed_value).otherwise(kept)
    return (F.when(h.isNull() | ~h.contains("."), F.lit("?"))
            .when(domain == ".", F.lit("?"))
            .otherwise(domain))


def presence_domain(host: Column, ip: Column | None = None) -> Column:
    """Domain shown on the live-visitor map.

    Unresolved hosts (NULL, '', '?' or the address itself) give '(unknown)';
    a host ending in an override suffix gives that suffix; a dotless host is
    kept as it is; otherwise the organisation-domain rule applies.
    """
    h = F.lower(host)
    unresolved = F.coalesce(h.isin("", "?"), F.lit(True))
    if ip is not None:
        unresolved = unresolved | F.coalesce(h == F.lower(ip), F.lit(False))
    override = F.lit(None).cast("string")
    for suffix in reversed(PRESENCE_OVERRIDE_SUFFIXES):
        override = F.when(h.endswith(suffix), F.lit(suffix)).otherwise(override)
    return (F.when(unresolved, F.lit("(unknown)"))
            .when(override.isNotNull(), override)
            .when(~h.contains("."), h)
            .otherwise(org_domain(h, packed_keeps_suffix=True)))
