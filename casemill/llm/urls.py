"""Column expressions for parsing URLs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common second-level suffixes under country-code TLDs, e.g. "co.uk".
_COUNTRY_SUFFIX = r"\.((?:ac|co|com|edu|gov|net|org)\.[a-z]{2})\z"
_IP_ADDRESS = r"^(\[.*\]|\d+(\.\d+){3})\z"


def url_host(url: Column) -> Column:
    """Extract the authority after the first ``://``, ASCII-lowercased, or '' if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Extract the path without the query string or fragment, or '' if there is none."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")


def public_suffix(hostname: Column, known_suffixes: Collection[str] = ()) -> Column:
    """Return the longest known suffix, falling back to one like "co.uk" and then to the TLD.

    Returns '' for an IP address.
    """
    label_counts = sorted(
        {suffix.count(".") + 1 for suffix in known_suffixes}, reverse=True
    )
    candidates = (
        F.substring_index(hostname, ".", -num_labels) for num_labels in label_counts
    )
    return F.coalesce(
        F.when(hostname.rlike(_IP_ADDRESS), ""),
        *(
            F.when(candidate.isin(*known_suffixes), candidate)
            for candidate in candidates
        ),
        F.nullif(F.regexp_extract(hostname, _COUNTRY_SUFFIX, 1), F.lit("")),
        F.substring_index(hostname, ".", -1),
    )


def registered_domain(hostname: Column, suffix: Column) -> Column:
    """Return the suffix plus the preceding label (eTLD+1). IP addresses are returned unchanged."""
    num_labels = F.size(F.split(suffix, r"\.")) + 1
    domain = F.call_function("substring_index", hostname, F.lit("."), -num_labels)
    return F.when(suffix == "", hostname).otherwise(domain)
