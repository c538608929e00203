"""The star schema: four dimensions, the report fact and the report-offence links."""

from __future__ import annotations

from dataclasses import dataclass

from casemill.model.table import Table

UNKNOWN = "unknown"


@dataclass(frozen=True, eq=False)
class Dimension(Table):
    """A code list.

    ``fields`` are the record fields that fill its columns, in the same order. ``default_key``
    is the member that a report points at when it has no code of its own.
    """

    fields: tuple[str, ...]
    default_key: int | str

    @property
    def code(self) -> str:
        """The key column. Child tables refer to it under the same name."""
        return self.key[0]

    @property
    def label(self) -> str:
        """The column with a member's name or description."""
        return self.value_columns[0]


AREAS = Dimension(
    "areas",
    key=("areaid",),
    columns={"areaid": "bigint", "areaname": "string"},
    fields=("area", "area_name"),
    default_key=0,
)
STATUSES = Dimension(
    "status",
    key=("statusid",),
    columns={"statusid": "string", "statusdesc": "string"},
    fields=("status", "status_desc"),
    default_key=UNKNOWN,
)
CRIMES = Dimension(
    "crimes",
    key=("crmcd",),
    columns={"crmcd": "bigint", "crmcddesc": "string", "part1_2": "string"},
    fields=("crm_cd", "crm_cd_desc", "part_1_2"),
    default_key=0,
)
WEAPONS = Dimension(
    "weapons",
    key=("weaponid",),
    columns={"weaponid": "bigint", "weapondesc": "string"},
    fields=("weapon_used_cd", "weapon_desc"),
    default_key=0,
)

# The columns of a report: name, type and the record field that it comes from.
_REPORT_COLUMNS = (
    ("dr_no", "bigint", "dr_no"),
    ("victid", "bigint", "victid"),
    ("daterptd", "date", "date_rptd"),
    ("dateocc", "date", "date_occ"),
    ("timeocc", "bigint", "time_occ"),
    ("areaid", "bigint", "area"),
    ("rptdistno", "bigint", "rpt_dist_no"),
    ("premisid", "bigint", "premis_cd"),
    ("premisdesc", "string", "premis_desc"),
    ("location", "string", "location"),
    ("crossstreet", "string", "cross_street"),
    ("lat", "double", "lat"),
    ("lon", "double", "lon"),
    ("statusid", "string", "status"),
    ("mocodes", "string", "mocodes"),
    ("weaponid", "bigint", "weapon_used_cd"),
)
REPORT_FIELDS = {name: field for name, _, field in _REPORT_COLUMNS}

FEATURE_COLUMNS = {
    "year": "int",
    "month": "int",
    "weekday": "string",
    "dayperiod": "string",
    "isweekend": "boolean",
    "hasweapon": "boolean",
}

BASE_REPORTS = Table(
    "reports",
    key=("dr_no",),
    columns={name: sql_type for name, sql_type, _ in _REPORT_COLUMNS},
)
REPORTS = Table(
    "crimereports", key=("dr_no",), columns={**BASE_REPORTS.columns, **FEATURE_COLUMNS}
)
LINKS = Table(
    "crimereportcrimes",
    key=("dr_no", "crmcd"),
    columns={"dr_no": "bigint", "crmcd": "bigint"},
)

# The values of a stub, which stands in for a report known only from its links. The rest is null.
REPORT_STUB = {
    "victid": 0,
    "timeocc": 0,
    "areaid": 0,
    "rptdistno": 0,
    "premisid": 0,
    "premisdesc": UNKNOWN,
    "location": UNKNOWN,
    "crossstreet": "none",
    "lat": 0.0,
    "lon": 0.0,
    "statusid": UNKNOWN,
    "mocodes": "none",
    "weaponid": 0,
}

DIMENSIONS = (AREAS, STATUSES, CRIMES, WEAPONS)
REPORT_DIMENSIONS = (AREAS, STATUSES, WEAPONS)

# Parents come before their children.
STAR_TABLES = (*DIMENSIONS, REPORTS, LINKS)
