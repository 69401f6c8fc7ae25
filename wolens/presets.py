"""Default labels, bounds and rule coefficients for maintenance work orders.

The rule coefficients are hand-set heuristics, not fitted values. Every operator that uses
them takes them as parameters; these are only the defaults.
"""

from __future__ import annotations

# Canonical labels, in domain order.
ASSET_TYPES = [
    "HVAC",
    "Electrical",
    "Plumbing",
    "Elevator",
    "Fire/Life Safety",
    "Lighting",
    "Pump",
    "Appliance",
    "Access Control",
    "Building Envelope",
]
CONDITIONS = ["Good", "Fair", "Poor"]
CRITICALITIES = ["Standard", "Important", "Critical"]
MAINTENANCE_TYPES = ["Corrective", "Preventive", "Inspection"]
OCCUPANCY_LEVELS = ["None", "Low", "Medium", "High"]  # 'None' is a real label, not a missing value
PRIORITY_LEVELS = ["Low", "Medium", "High", "Emergency"]

# Label columns that are canonicalised, with their canonical spellings.
CANONICAL_LABELS = {"asset_type": ASSET_TYPES, "priority": PRIORITY_LEVELS}

UNKNOWN_CONDITION = "Unknown"

# Valid ranges: (lower, lower inclusive, upper, upper inclusive). Values outside become null.
VALID_RANGES = {
    "asset_age_years": (0.0, True, 50.0, True),
    "resolution_hours": (0.0, False, 240.0, True),
    "estimated_repair_cost": (0.0, True, 25000.0, True),
}

# High-risk thresholds.
MIN_FAILURES = 3
MIN_OVERDUE_DAYS = 30

# Age band cuts in years and their labels; a value takes the first label whose cut it is below.
AGE_BAND_CUTS = [5.0, 12.0, 20.0]
AGE_BAND_LABELS = ["under_5", "5_to_12", "12_to_20", "20_plus"]

# Quantiles that cut a score into the four priority levels.
PRIORITY_QUANTILES = [0.22, 0.69, 0.94]

# Reference day for ages stored in the asset register.
REGISTER_AS_OF = "2026-01-01"

# Failure weight of an asset: max(0.2, (0.6 + age / 20) * condition factor).
FAILURE_WEIGHT_CONDITION = {"Good": 0.7, "Fair": 1.0, "Poor": 1.6}

# Expected failures in the prior year: base rate by condition plus an age term.
FAILURE_RATE_CONDITION = {"Good": 0.4, "Fair": 1.2, "Poor": 2.6}

# Preventive-maintenance interval in days by criticality; any other label uses the default.
PM_INTERVAL_DAYS = {"Critical": 90.0, "Important": 150.0}
PM_INTERVAL_DEFAULT = 210.0

# Occupancy impact score: criticality term, and the band cuts with their labels.
OCCUPANCY_CRITICALITY = {"Standard": 0.0, "Important": 0.4, "Critical": 0.9}
OCCUPANCY_BAND_CUTS = [-0.1, 0.65, 1.35]
OCCUPANCY_BAND_LABELS = ["None", "Low", "Medium", "High"]

# Safety probability terms by asset type and by criticality.
SAFETY_ASSET_TYPE = {
    "HVAC": 0.04,
    "Electrical": 0.13,
    "Plumbing": 0.05,
    "Elevator": 0.18,
    "Fire/Life Safety": 0.28,
    "Lighting": 0.03,
    "Pump": 0.06,
    "Appliance": 0.03,
    "Access Control": 0.08,
    "Building Envelope": 0.04,
}
SAFETY_CRITICALITY = {"Standard": 0.0, "Important": 0.02, "Critical": 0.07}

# Repair cost estimate: base cost by asset type, factors by condition and maintenance type.
COST_ASSET_TYPE = {
    "HVAC": 900.0,
    "Electrical": 600.0,
    "Plumbing": 500.0,
    "Elevator": 1800.0,
    "Fire/Life Safety": 750.0,
    "Lighting": 250.0,
    "Pump": 850.0,
    "Appliance": 350.0,
    "Access Control": 450.0,
    "Building Envelope": 1100.0,
}
COST_CONDITION = {"Good": 0.85, "Fair": 1.0, "Poor": 1.35}
COST_MAINTENANCE = {"Corrective": 1.15, "Preventive": 0.65}
COST_MAINTENANCE_DEFAULT = 0.45

# Urgency score terms by occupancy impact, criticality, condition and maintenance type.
URGENCY_OCCUPANCY = {"None": -0.3, "Low": 0.0, "Medium": 0.55, "High": 1.25}
URGENCY_CRITICALITY = {"Standard": 0.0, "Important": 0.35, "Critical": 0.85}
URGENCY_CONDITION = {"Good": 0.0, "Fair": 0.25, "Poor": 0.75}
URGENCY_MAINTENANCE = {"Corrective": 0.35, "Inspection": -0.15}
URGENCY_MAINTENANCE_DEFAULT = -0.3

# Resolution estimate: complexity by condition and response factor by priority.
RESOLUTION_COMPLEXITY = {"Good": 0.0, "Fair": 0.4, "Poor": 0.9}
RESOLUTION_RESPONSE = {"Low": 1.15, "Medium": 1.0, "High": 0.85, "Emergency": 0.70}
RESOLUTION_BASE_HOURS = 11.0

# Fault injection rates.
NULL_RATES = {"asset_condition": 0.025, "days_since_last_service": 0.03, "estimated_repair_cost": 0.02}
FORMAT_NOISE_RATES = {"asset_type": 0.02, "priority": 0.015}
# Outliers: column -> (rate, low, high, decimals, sign)
OUTLIER_SPECS = {
    "asset_age_years": (0.003, 0.5, 3.0, 1, -1.0),
    "resolution_hours": (0.003, 500.0, 1200.0, 1, 1.0),
    "estimated_repair_cost": (0.002, 40000.0, 100000.0, 2, 1.0),
}
DUPLICATE_FRACTION = 0.005
LABEL_NOISE_RATE = 0.04
