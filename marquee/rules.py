"""The catalogue's cleaning and labelling rules, gathered in one config object."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FilmRules:
    """Bounds of the film cleaning rules; every bound is inclusive."""

    required: tuple[str, ...] = ("tmdb_id", "title", "budget", "revenue", "vote_count")
    min_votes: int = 100
    rating_range: tuple[float, float] = (0.0, 10.0)
    runtime_range: tuple[int, int] = (1, 1000)
    year_range: tuple[int, int] = (2000, 2026)
    # Listing pages read per year at most; the catalogue API serves no more.
    max_pages: int = 500
    # Attempts per recorded request before a request counts as failed.
    max_attempts: int = 3


DEFAULT_RULES = FilmRules()

# Budget tiers: (upper bound inclusive, label); the last tier has no upper bound.
BUDGET_TIERS: tuple[tuple[int | None, str], ...] = (
    (10_000_000, "Low (<$10M)"),
    (50_000_000, "Mid ($10-50M)"),
    (150_000_000, "High ($50-150M)"),
    (None, "Blockbuster (>=$150M)"),
)

# Commercial performance on the rounded return multiple: (upper bound inclusive, label).
PERFORMANCE_BANDS: tuple[tuple[float | None, str], ...] = (
    (1.0, "Flop (<1x)"),
    (2.0, "Profitable (1-2x)"),
    (None, "Hit (>=2x)"),
)

# Cleaning stages in the order they apply.
CLEANING_STAGES: tuple[str, ...] = (
    "null_required",
    "dup_tmdb_id",
    "range_budget",
    "range_revenue",
    "range_vote_count",
    "range_vote_average",
    "normalize_runtime",
    "range_release_year",
)


@dataclass(frozen=True)
class ExportOptions:
    """CSV text form read by the downstream dashboard."""

    options: dict = field(
        default_factory=lambda: {
            "header": "true",
            "encoding": "UTF-8",
            "quote": '"',
            "escape": '"',
            "emptyValue": "",
            "nullValue": "",
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "dateFormat": "yyyy-MM-dd",
            "lineSep": "\n",
        }
    )
