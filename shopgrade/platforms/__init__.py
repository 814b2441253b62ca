"""Parsing, validation and aggregation rules for the seven platforms that deliver JSON snapshots."""

from shopgrade.platforms import ads, bureau, catalog, sales, social, video, web
from shopgrade.platforms.base import Platform

PLATFORMS = tuple(
    module.PLATFORM for module in (sales, web, ads, social, bureau, catalog, video)
)
PLATFORM_CODES = tuple(platform.code for platform in PLATFORMS)


def get_platform(name: str) -> Platform:
    """Look up a platform by its code, ignoring case and surrounding whitespace."""
    code = name.strip().lower()
    if code not in PLATFORM_CODES:
        raise ValueError(
            f"Unknown platform {name!r}; expected one of {', '.join(PLATFORM_CODES)}"
        )
    return PLATFORMS[PLATFORM_CODES.index(code)]
