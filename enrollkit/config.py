"""Business rules and report parameters.

Every constant the reports depend on lives here as data, so a team can change a
rule table or a report window without touching the job code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class CategoryRule:
    """One rule of the exam-category normaliser.

    Exactly one of ``equals`` (exact values, case-sensitive), ``contains``
    (literal substring), ``like`` (SQL LIKE pattern) or ``lower_equals``
    (equality after lower-casing) is set. Rules apply in order; the first
    match gives ``output``.
    """

    output: str
    equals: tuple[str, ...] = ()
    contains: str | None = None
    like: str | None = None
    lower_equals: str | None = None


# Exam-category normalisation rules, in evaluation order (first match wins).
# Values that no rule matches pass through unchanged.
CATEGORY_RULES: tuple[CategoryRule, ...] = (
    CategoryRule("Vernacular", contains="Vernacular"),
    CategoryRule("State Exams", equals=("Bihar Exams", "UP Exams", "WB Exams")),
    CategoryRule("WBPSC", equals=("State PSC - WBPSC",)),
    CategoryRule("STATE BOARDS", equals=("Board_Exam",)),
    CategoryRule("STATE BOARDS", like="%State%Board%"),
    CategoryRule("CUET UG", equals=("CUET Arts", "CUET Science")),
    CategoryRule("COMMERCE", equals=("Commerce", "CUET Commerce")),
    CategoryRule("Design_Wallah", equals=("ARCHITECTURE", "Architecture", "Design Wallah")),
    CategoryRule("BPSC", equals=("State PSC - BPSC",)),
    CategoryRule("GATE", equals=("ESE",)),
    CategoryRule("MBA_GMAT", equals=("GMAT",)),
    CategoryRule("MPPSC", equals=("State PSC - MPPSC",)),
    CategoryRule("MPSC", equals=("State PSC - MPSC",)),
    CategoryRule("Nursing Exams", equals=("Nursing",)),
    CategoryRule("OPSC", equals=("State PSC - OPSC",)),
    CategoryRule("SSC", equals=("Railway",)),
    CategoryRule("TET", equals=("Teaching",)),
    CategoryRule("UPPSC", equals=("State PSC - UPPSC",)),
    CategoryRule("Foundation", lower_equals="foundation"),
    CategoryRule("Pre_Foundation", equals=("Pre_Foundation", "PRE_FOUNDATION")),
)

# Owner (business leader) of each normalised exam category. Categories not
# listed belong to nobody and get the label in ``UNOWNED``.
OWNER_CATEGORIES: dict[str, tuple[str, ...]] = {
    "OWNER_A": ("COMMERCE", "CA", "MBA", "CLAT", "IIT JAM", "UGC NET", "CS", "CSIR NET",
                "Nursing Exams", "IPMAT", "CUET PG", "Pharma", "Design_Wallah", "IELTS",
                "CA Final", "ACCA", "NEET_PG", "CA Offline", "MBA_GMAT", "BFSI"),
    "OWNER_B": ("SSC", "Banking", "WBPSC", "TET", "JAIIB AND CAIIB", "State Exams"),
    "OWNER_C": ("UPSC", "BPSC", "UPPSC", "MPSC", "Agriculture", "MPPSC", "Judiciary", "GATE",
                "AE/JE", "OPSC"),
    "OWNER_D": ("IIT-JEE", "NEET", "Foundation", "Pre_Foundation", "STATE BOARDS", "Defence",
                "Vernacular", "CUET UG", "Bharat Batch"),
    "OWNER_E": ("Power Batch",),
}
UNOWNED = "TBA"


@dataclass(frozen=True)
class ReportConfig:
    """Parameters of the enrollment report (detail and summary)."""

    # Organisations whose orders the report covers.
    org_ids: tuple[str, ...] = ("64f2a9c1b3e5d7f9a1c3e5b7", "65b0d2f4a6c8e0b2d4f6a8c0")
    order_types: tuple[str, ...] = ("BATCH", "COMBO_PACKAGE")
    # Inclusive range of local order dates, local time being order time plus the offset.
    start: date = date(2025, 2, 28)
    end: date = date(2025, 11, 6)
    offset_minutes: int = 330
    # Report scope: one owner and a few of that owner's categories.
    scope_owner: str = "OWNER_D"
    scope_categories: tuple[str, ...] = ("IIT-JEE", "NEET", "Foundation", "CUET UG")
    # A PRO purchase counts as PRO only for these owners.
    pro_owners: tuple[str, ...] = ("OWNER_A", "OWNER_B", "OWNER_C", "OWNER_D")
    category_rules: tuple[CategoryRule, ...] = CATEGORY_RULES
    owners: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(OWNER_CATEGORIES))
    # Plan-eligibility join: broadcast the per-batch plan table when it has at
    # most this many rows (about 100 bytes each, so about 50 MB), otherwise use a
    # salted shuffle join.
    broadcast_row_limit: int = 500_000
    join_salt_buckets: int = 32


@dataclass(frozen=True)
class FilterState:
    """One dashboard filter: an inclusive date range and three value lists.

    A missing bound is open; an empty list means no condition on that column.
    """

    start: date | None = None
    end: date | None = None
    batches: tuple[str, ...] = ()
    exams: tuple[str, ...] = ()
    plans: tuple[str, ...] = ()


# Dashboard constants: trailing window length (both ends count, so eight dates),
# the crore divisor and the panel sizes.
TRAILING_DAYS = 7
CRORE = 10_000_000
TOP_BATCHES = 15
TOP_EXAMS = 10
CELL_LIMIT = 10_000_000
GRID_PREAMBLE_ROWS = 6


# Display labels of the batch export, in column order.
EXPORT_LABELS: tuple[tuple[str, str], ...] = (
    ("batch_name", "Batch Name"), ("total_enrollments", "Total Enrollments"),
    ("exam_category", "Exam Category"), ("revenue_cr", "Total Revenue (₹ Cr)"),
    ("primary_orders", "Primary Orders"), ("upgrade_orders", "Upgrade Orders"), ("leader", "Leader"),
)

# Display labels of the on-screen batch table, in the order it is shown.
TABLE_LABELS: tuple[tuple[str, str], ...] = (
    ("name", "Batch Name"), ("exam", "Exam Category"), ("revenue_cr", "Total Revenue (₹ Cr)"),
    ("order_mix", "Order Types"), ("leader", "Leader"), ("enrollments", "Total Enrollments"),
)
