"""Column names, required headers and the constants the analysis uses by default."""

from __future__ import annotations

from dataclasses import dataclass, field

# Lineage columns carried by the sheet tables: which workbook version and row a line came from.
LINEAGE = ("source_file", "file_modified", "sheet_row")
EXPORT_LINEAGE = ("export_file", "line_no")

KEY = ("provider", "sku_description")
BILL_TEXT = ("provider", "sku_description", "product_category", "usage_category")
USAGE_TEXT = ("provider", "sku_description", "project_id", "region")
AMOUNT = "total_emissions_kgco2"
SHARE = "project_share_of_total"
WEIGHT = "total_project_share_for_sku"

# Required input headers, compared after trimming surrounding whitespace.
BILL_REQUIRED = ("provider", "sku_description", "product_category", "usage_category", AMOUNT)
USAGE_REQUIRED = ("provider", "sku_description", "project", "region", SHARE)
BILL_EXPORT_REQUIRED = BILL_REQUIRED
USAGE_EXPORT_REQUIRED = ("provider", "sku_description", "project", "region", "emissions_pct_of_total")

METHOD_EXACT = "exact_provider_plus_sku"
METHOD_OVERHEAD = "shared_overhead"

# Reconciliation: absolute tolerance scaled by the bill's absolute mass.
RECONCILE_TOLERANCE = 1e-9
MICRO_AMOUNT = 1e-6

# Region proxy index: a region is a material customer region when its matched
# share reaches MIN_MATERIAL_SHARE and its name does not match this pattern
# (case-insensitive search; the dot matches any character).
MIN_MATERIAL_SHARE = 0.05
EXCLUDED_REGION_PATTERN = "admin|vpn.internal"

GROWTH = 1.2
STRETCH = 0.9
TOP_K = 10
TOP_SHARES = (0.01, 0.05)
REGION_SUFFIX = ".gridhost.example"


@dataclass(frozen=True)
class Lever:
    """A reduction lever: bill lines whose SKU text matches ``pattern`` save ``rate``."""

    name: str
    pattern: str
    rate: float
    regex: bool = True


# The three illustrative reduction levers, all case-insensitive searches on the SKU text.
DEFAULT_LEVERS = (
    Lever("reduce_data_transfer_out", "data transfer out", 0.10),
    Lever("right_size_i3_4xlarge_fleet", "i3.4xlarge", 0.15, regex=False),
    Lever("storage_lifecycle_hygiene", "storage|snapshot|gp3|gb-month", 0.10),
)


@dataclass(frozen=True)
class SkewPolicy:
    """How hot keys of a fan-out join are split.

    A key is hot when it holds more than ``rows_per_task`` rows and more than
    ``hot_share`` of all rows on the large side, so at most ``1 / hot_share`` keys
    can be hot: that list has a proven size bound and is safe to broadcast.  A hot
    key is spread over ceil(rows / rows_per_task) tasks.
    """

    hot_share: float = 1e-4
    rows_per_task: int = 1_000_000


@dataclass(frozen=True)
class Settings:
    reconcile_tolerance: float = RECONCILE_TOLERANCE
    micro_amount: float = MICRO_AMOUNT
    min_material_share: float = MIN_MATERIAL_SHARE
    excluded_region_pattern: str = EXCLUDED_REGION_PATTERN
    growth: float = GROWTH
    stretch: float = STRETCH
    top_k: int = TOP_K
    region_suffix: str = REGION_SUFFIX
    levers: tuple[Lever, ...] = DEFAULT_LEVERS
    skew: SkewPolicy = field(default_factory=SkewPolicy)
