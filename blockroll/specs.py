"""Static descriptions of vintages, growth periods, geographic levels and states.

Everything here is plain data: the operators read these descriptions instead of
hard-coding column names, so a new release or a new level is a new entry here.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Vintage:
    """One release of the block counts, identified by the stamp in its file names."""

    stamp: str  # MMYYYY stamp in the delivered file name
    suffix: str  # suffix of the measure columns, e.g. "20" gives HU_20 and gq_20

    @property
    def hu(self) -> str:
        return f"HU_{self.suffix}"

    @property
    def gq(self) -> str:
        return f"gq_{self.suffix}"


# Releases that feed the growth tables; the 2020 count is the baseline.
VINTAGES: tuple[Vintage, ...] = (
    Vintage("062022", "20"),
    Vintage("072024", "24"),
    Vintage("072025", "25"),
)

MEASURES: tuple[str, ...] = tuple(c for v in VINTAGES for c in (v.hu, v.gq))


@dataclass(frozen=True)
class Period:
    """A growth period between two vintages.

    ``years`` set means a compound annual rate column ``rate`` = ratio^(1/years) - 1;
    ``years`` None means a one-year rate ``rate`` = ratio - 1.
    """

    start: str
    end: str
    change: str  # absolute growth column (long)
    ratio: str  # growth ratio column (double)
    rate: str  # annual rate column (double)
    years: float | None


# The three periods of the growth tables. The elapsed years between the April 2020
# baseline and the 2024 and 2025 releases are fixed constants of the method.
PERIODS: tuple[Period, ...] = (
    Period("20", "24", "hg_20_24", "hgi_20_24", "cagr_20_24", 4.33),
    Period("24", "25", "hg_24_25", "hgi_25", "agr_25", None),
    Period("20", "25", "hg_20_25", "hgi_20_25", "cagr_20_25", 5.33),
)

GROWTH_COLUMNS: tuple[str, ...] = tuple(c for p in PERIODS for c in (p.change, p.ratio, p.rate))

# The ratio columns compared with a parent area, and the suffix used in the index name.
# The last period is compared through its annual rate (agr_25), the others through
# the ratio minus one, which is the same quantity.
INDEX_INPUTS: tuple[tuple[str, str], ...] = (
    ("20_24", "hgi_20_24"),
    ("20_25", "hgi_20_25"),
    ("25", "agr_25"),
)

# National percentiles: output column and the metric ranked.
PERCENTILE_METRICS: tuple[tuple[str, str], ...] = (
    ("pctl_20_24_us", "hgi_20_24"),
    ("pctl_20_25_us", "hgi_20_25"),
    ("pctl_25_us", "agr_25"),
)

# The 50 states and the District of Columbia: FIPS code, postal code, and the name as
# written (without spaces) in the delivered count file names.
STATES: tuple[tuple[str, str, str], ...] = (
    ("01", "al", "Alabama"),
    ("02", "ak", "Alaska"),
    ("04", "az", "Arizona"),
    ("05", "ar", "Arkansas"),
    ("06", "ca", "California"),
    ("08", "co", "Colorado"),
    ("09", "ct", "Connecticut"),
    ("10", "de", "Delaware"),
    ("11", "dc", "DistrictofColumbia"),
    ("12", "fl", "Florida"),
    ("13", "ga", "Georgia"),
    ("15", "hi", "Hawaii"),
    ("16", "id", "Idaho"),
    ("17", "il", "Illinois"),
    ("18", "in", "Indiana"),
    ("19", "ia", "Iowa"),
    ("20", "ks", "Kansas"),
    ("21", "ky", "Kentucky"),
    ("22", "la", "Louisiana"),
    ("23", "me", "Maine"),
    ("24", "md", "Maryland"),
    ("25", "ma", "Massachusetts"),
    ("26", "mi", "Michigan"),
    ("27", "mn", "Minnesota"),
    ("28", "ms", "Mississippi"),
    ("29", "mo", "Missouri"),
    ("30", "mt", "Montana"),
    ("31", "ne", "Nebraska"),
    ("32", "nv", "Nevada"),
    ("33", "nh", "NewHampshire"),
    ("34", "nj", "NewJersey"),
    ("35", "nm", "NewMexico"),
    ("36", "ny", "NewYork"),
    ("37", "nc", "NorthCarolina"),
    ("38", "nd", "NorthDakota"),
    ("39", "oh", "Ohio"),
    ("40", "ok", "Oklahoma"),
    ("41", "or", "Oregon"),
    ("42", "pa", "Pennsylvania"),
    ("44", "ri", "RhodeIsland"),
    ("45", "sc", "SouthCarolina"),
    ("46", "sd", "SouthDakota"),
    ("47", "tn", "Tennessee"),
    ("48", "tx", "Texas"),
    ("49", "ut", "Utah"),
    ("50", "vt", "Vermont"),
    ("51", "va", "Virginia"),
    ("53", "wa", "Washington"),
    ("54", "wv", "WestVirginia"),
    ("55", "wi", "Wisconsin"),
    ("56", "wy", "Wyoming"),
)

# Connecticut: its 2020 counties were replaced by planning regions in 2022, so its
# block ids are remapped before any prefix rollup.
REMAPPED_STATE = "09"

# Label given to areas with no CBSA once their indexes are computed.
NO_CBSA_LABEL = "CT000"


@dataclass(frozen=True)
class Level:
    """A rollup level of the block table.

    ``key`` is the level's area column; ``prefix`` the number of leading characters of
    the rollup block id that form it (None when it comes from a lookup column);
    ``per_state`` whether the state code is part of the key.
    """

    name: str
    key: str | None
    prefix: int | None = None
    source: str | None = None
    per_state: bool = True


LEVELS: tuple[Level, ...] = (
    Level("block_group", "block_group", prefix=12),
    Level("tract", "tract", prefix=11),
    Level("county", "co_fips", prefix=5),
    Level("zcta_part", "zcta_20", source="zcta_20"),
    Level("cousub", "cousub", source="cousub"),
    Level("place", "place", source="place"),
    Level("ua", "ua", source="ua"),
    Level("state", None),
    Level("us", None, per_state=False),
    Level("cbsa", "cbsa23", source="cbsa23", per_state=False),
)

# Default (place code, state) pairs of the place lookup: places present in most
# deliveries, one pair listed twice and one that matches nothing.
LOOKUP_PLACE_PAIRS: tuple[tuple[str, str], ...] = (
    ("00002", "06"), ("00002", "44"), ("00002", "44"), ("35000", "27"), ("99999", "99"),
)
