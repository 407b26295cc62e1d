"""Parsing of source and sink addresses of the form ``LOCATION?option=value&...``."""

from urllib.parse import parse_qsl


def parse_address(address: str) -> tuple[str, dict[str, str]]:
    """Split an address into its location and options. Options in the address are URL-encoded."""
    location, _, query = address.partition("?")
    return location, dict(parse_qsl(query, strict_parsing=bool(query)))
