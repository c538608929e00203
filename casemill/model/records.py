"""Field definitions for crime report records in the feeds and bulk exports."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum


class FieldType(Enum):
    """The type a raw string is parsed as. Values are the resulting Spark SQL types."""

    INTEGER = "bigint"
    DOUBLE = "double"
    DATE = "date"
    TEXT = "string"


@dataclass(frozen=True)
class Field:
    """A record field. ``default`` replaces missing or unparseable values."""

    name: str
    kind: FieldType
    default: int | float | str | None = None


# Schema of the main feed, in wire order.
WIRE_FIELDS = (
    Field("dr_no", FieldType.INTEGER, 0),
    Field("date_rptd", FieldType.DATE),
    Field("date_occ", FieldType.DATE),
    Field("time_occ", FieldType.INTEGER, 0),
    Field("area", FieldType.INTEGER, 0),
    Field("area_name", FieldType.TEXT),
    Field("rpt_dist_no", FieldType.INTEGER, 0),
    Field("part_1_2", FieldType.INTEGER, 0),
    Field("crm_cd", FieldType.INTEGER, 0),
    Field("crm_cd_desc", FieldType.TEXT),
    Field("mocodes", FieldType.TEXT, "none"),
    Field("victid", FieldType.INTEGER, 0),
    Field("premis_cd", FieldType.INTEGER, 0),
    Field("premis_desc", FieldType.TEXT),
    Field("weapon_used_cd", FieldType.INTEGER, 0),
    Field("weapon_desc", FieldType.TEXT, "none"),
    Field("status", FieldType.TEXT),
    Field("status_desc", FieldType.TEXT),
    Field("crm_cd_1", FieldType.INTEGER, 0),
    Field("crm_cd_2", FieldType.INTEGER, 0),
    Field("crm_cd_3", FieldType.INTEGER, 0),
    Field("crm_cd_4", FieldType.INTEGER, 0),
    Field("location", FieldType.TEXT),
    Field("cross_street", FieldType.TEXT, "none"),
    Field("lat", FieldType.DOUBLE, 0.0),
    Field("lon", FieldType.DOUBLE, 0.0),
)

OFFENCE_SLOTS = ("crm_cd_1", "crm_cd_2", "crm_cd_3", "crm_cd_4")

# Standard CSV export headers mapped to their fields, in file order.
EXPORT_COLUMNS = {
    "DR_NO": Field("dr_no", FieldType.INTEGER, 0),
    "Date Rptd": Field("date_rptd", FieldType.DATE),
    "DATE OCC": Field("date_occ", FieldType.DATE),
    "TIME OCC": Field("time_occ", FieldType.INTEGER, 0),
    "AREA": Field("area", FieldType.INTEGER, 0),
    "AREA NAME": Field("area_name", FieldType.TEXT),
    "Rpt Dist No": Field("rpt_dist_no", FieldType.INTEGER, 0),
    "Part 1-2": Field("part_1_2", FieldType.INTEGER, 0),
    "Crm Cd": Field("crm_cd", FieldType.INTEGER, 0),
    "Crm Cd Desc": Field("crm_cd_desc", FieldType.TEXT),
    "Mocodes": Field("mocodes", FieldType.TEXT),
    "Vict Age": Field("vict_age", FieldType.INTEGER, 0),
    "Vict Sex": Field("vict_sex", FieldType.TEXT),
    "Vict Descent": Field("vict_descent", FieldType.TEXT),
    "Premis Cd": Field("premis_cd", FieldType.INTEGER, 0),
    "Premis Desc": Field("premis_desc", FieldType.TEXT),
    "Weapon Used Cd": Field("weapon_used_cd", FieldType.INTEGER, 0),
    "Weapon Desc": Field("weapon_desc", FieldType.TEXT),
    "Status": Field("status", FieldType.TEXT),
    "Status Desc": Field("status_desc", FieldType.TEXT),
    "Crm Cd 1": Field("crm_cd_1", FieldType.INTEGER, 0),
    "Crm Cd 2": Field("crm_cd_2", FieldType.INTEGER, 0),
    "Crm Cd 3": Field("crm_cd_3", FieldType.INTEGER, 0),
    "Crm Cd 4": Field("crm_cd_4", FieldType.INTEGER, 0),
    "LOCATION": Field("location", FieldType.TEXT),
    "Cross Street": Field("cross_street", FieldType.TEXT),
    "LAT": Field("lat", FieldType.DOUBLE, 0.0),
    "LON": Field("lon", FieldType.DOUBLE, 0.0),
}
EXPORT_HEADER = tuple(EXPORT_COLUMNS)
EXPORT_FIELDS = tuple(EXPORT_COLUMNS.values())

# The victim feed uses the export schema, with different types or defaults for these fields.
_VICTIM_FIELD_OVERRIDES = (
    Field("mocodes", FieldType.TEXT, "none"),
    Field("vict_sex", FieldType.TEXT, "unknown"),
    Field("vict_descent", FieldType.TEXT, "unknown"),
    Field("premis_cd", FieldType.DOUBLE, 0.0),
    Field("weapon_used_cd", FieldType.DOUBLE, 0.0),
    Field("weapon_desc", FieldType.TEXT, "none"),
    *(Field(slot, FieldType.DOUBLE, 0.0) for slot in OFFENCE_SLOTS),
    Field("cross_street", FieldType.TEXT, "none"),
    Field("lat", FieldType.DOUBLE),
    Field("lon", FieldType.DOUBLE),
)


def _index_by_name(fields: Iterable[Field]) -> dict[str, Field]:
    return {field.name: field for field in fields}


VICTIM_FIELDS = tuple(
    (_index_by_name(EXPORT_FIELDS) | _index_by_name(_VICTIM_FIELD_OVERRIDES)).values()
)


def get_field_names(
    fields: Iterable[Field], field_type: FieldType | None = None
) -> list[str]:
    """Return the field names, optionally filtered by type."""
    return [field.name for field in fields if field_type in (None, field.kind)]


def get_sql_types(fields: Iterable[Field]) -> dict[str, str]:
    """Map each field name to its Spark SQL type after cleaning."""
    return {field.name: field.kind.value for field in fields}


def get_wire_fields(*names: str) -> tuple[Field, ...]:
    """Look up wire fields by name and return them in the requested order."""
    fields_by_name = _index_by_name(WIRE_FIELDS)
    if unknown_names := [name for name in names if name not in fields_by_name]:
        raise ValueError(f"not a wire field: {', '.join(unknown_names)}")
    return tuple(fields_by_name[name] for name in names)
