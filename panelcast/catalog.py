"""Names of the indicators, side tables and keys the library works with.

The values below are the panel's vocabulary: the indicator names in delivery
order (the first eight are forecast targets, the last twenty drivers) and the
measure columns of each side table.  Operators take these as defaults and
accept other lists.
"""

from __future__ import annotations

ENTITY = "iso3"
PERIOD = "year"
KEY = (ENTITY, PERIOD)

# Forecast targets, in panel order.
TARGETS = (
    "unemployment_rate",
    "labor_force_participation",
    "gdp_per_capita",
    "services_employment_share",
    "industry_employment_share",
    "agriculture_employment_share",
    "wage_employees",
    "vulnerable_employment",
)

# Driver indicators, in panel order.
DRIVERS = (
    "internet_users",
    "mobile_subscriptions",
    "secure_internet_servers",
    "high_tech_exports",
    "rd_spend_pct_gdp",
    "patent_applications",
    "researchers_per_million",
    "scientific_articles",
    "tertiary_enrollment",
    "secondary_completion",
    "adult_literacy",
    "education_expenditure",
    "gdp_growth",
    "urban_population",
    "inflation_cpi",
    "trade_pct_gdp",
    "electricity_access",
    "population_density",
    "age_dependency_ratio",
    "female_labor_participation",
)

INDICATORS = TARGETS + DRIVERS

# Side tables joined onto the panel by (iso3, year), with their measure columns.
SIDE_TABLES = {
    "automation_risk": (
        "automation_risk",
        "high_risk_jobs_pct",
        "medium_risk_jobs_pct",
        "low_risk_jobs_pct",
    ),
    "remote_work_trends": (
        "remote_work_percentage",
        "hybrid_work_percentage",
        "office_only_percentage",
        "digital_nomads_pct",
        "remote_capable_jobs_pct",
    ),
    "ai_adoption_index": (
        "ai_adoption_index",
        "ml_investment_score",
        "ai_talent_density",
        "ai_startup_density",
        "enterprise_ai_adoption",
        "govt_ai_readiness",
    ),
    "skills_gap": (
        "skills_gap_index",
        "digital_skills_gap",
        "technical_skills_gap",
        "soft_skills_gap",
        "stem_graduates_shortage",
        "retraining_rate",
        "job_transition_difficulty",
    ),
}

SIDE_MEASURES = tuple(m for ms in SIDE_TABLES.values() for m in ms)

# Every base measure of the enriched panel: indicators, then side measures.
BASE_MEASURES = INDICATORS + SIDE_MEASURES

HORIZONS = (5, 10, 20)
LAGS = (1, 2, 3)
ROLL_WINDOWS = (3, 5)

# Measures used to profile areas for segmentation.
SEGMENT_MEASURES = (
    "internet_users",
    "mobile_subscriptions",
    "rd_spend_pct_gdp",
    "patent_applications",
    "scientific_articles",
    "high_tech_exports",
    "labor_force_participation",
    "unemployment_rate",
    "services_employment_share",
    "industry_employment_share",
    "tertiary_enrollment",
    "female_labor_participation",
)
