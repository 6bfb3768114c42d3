"""Extract IDs from resource paths such as `customers/<account>/<kind>/<id>`."""

from headroom.functions.literals import literal
from headroom.functions.numbers import parse_integer

# Matches an ID in a decoded recommendation token.
_EMBEDDED_ID_PATTERN = "[0-9]{5,15}"


def account_segment(path: str) -> str:
    """Extract the account segment as a string, or null if the path is too short."""
    return f"get(split({path}, '/'), 1)"


def id_segment(path: str) -> str:
    """Extract the ID segment as a string, or null if the path is too short."""
    return f"get(split({path}, '/'), 3)"


def resource_id(path: str) -> str:
    return parse_integer(id_segment(path))


def parse_canonical_id(text: str) -> str:
    """Parse `text` as a numeric ID, returning null if it doesn't round-trip (e.g. '0123').

    As a join key, this matches the same rows as a string comparison while letting the other side
    keep its numeric key and its partitioning.
    """
    return f"CASE WHEN CAST({parse_integer(text)} AS STRING) = {text} THEN {parse_integer(text)} END"


def decode_token(token: str) -> str:
    """Decode a base64url token as Latin-1, dropping invalid characters and trailing bits."""
    cleaned = f"regexp_replace(translate({token}, '-_', '+/'), '[^A-Za-z0-9+/]', '')"
    # A final group of one character encodes less than a byte, and the decoder rejects it.
    truncated = (
        f"left({cleaned}, length({cleaned}) - CAST(length({cleaned}) % 4 = 1 AS INT))"
    )
    return f"decode(unbase64({truncated}), 'ISO-8859-1')"


def link_id(recommendation_name: str) -> str:
    """Extract the account ID used in console links from a recommendation's resource name.

    Returns the first ID in the name's trailing token that differs from the path's account ID,
    falling back to that account ID if there is none.
    """
    account_id = account_segment(recommendation_name)
    token = decode_token(f"substring_index({recommendation_name}, '/', -1)")
    ids = f"regexp_extract_all({token}, '{_EMBEDDED_ID_PATTERN}', 0)"
    return f"coalesce(get(array_remove({ids}, replace(coalesce({account_id}, ''), '-', '')), 0), {account_id})"


def recommendations_link(console_url: str, account_link_id: str) -> str:
    url_prefix = literal(f"{console_url}/aw/recommendations?ocid=")
    return f"({url_prefix} || {account_link_id} || '&opp=100')"


def campaign_link(console_url: str, account_link_id: str, campaign_id: str) -> str:
    url_prefix = literal(f"{console_url}/aw/overview?campaignId=")
    return f"({url_prefix} || CAST({campaign_id} AS STRING) || '&ocid=' || {account_link_id})"
