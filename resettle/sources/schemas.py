"""Schema definitions and validation for all input tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from resettle.errors import SchemaError

Columns = Mapping[str, str]

# Column names and Spark SQL types, keyed by table name.
TABLE_SCHEMAS: Mapping[str, Columns] = {
    "res_company": {
        "id": "bigint",
        "name": "string",
        "email": "string",
        "phone": "string",
    },
    "res_partner": {
        "id": "bigint",
        "name": "string",
        "company_id": "bigint",
        "website": "string",
        "street": "string",
        "zip": "string",
        "city": "string",
        "country_id": "bigint",
        "email": "string",
        "phone": "string",
        "commercial_company_name": "string",
        "email_normalized": "string",
        "phone_sanitized": "string",
    },
    "hr_job": {"id": "bigint", "name": "string", "company_id": "bigint"},
    "hr_department": {
        "id": "bigint",
        "name": "string",
        "active": "boolean",
        "parent_id": "bigint",
        "manager_id": "bigint",
        "company_id": "bigint",
    },
    "hr_employee": {
        "id": "bigint",
        "name": "string",
        "idc_no": "string",
        "address_id": "bigint",
        "fingerprint_id": "string",
        "join_date": "date",
        "personal_mobile": "string",
        "personal_email": "string",
        "work_email": "string",
        "work_phone": "string",
        "coach_id": "bigint",
        "parent_id": "bigint",
        "department_id": "bigint",
        "job_id": "bigint",
        "resource_calendar_id": "bigint",
        "country_id": "bigint",
        "identification_id": "string",
        "passport_id": "string",
        "passport_expiry_date": "date",
        "tin_no": "string",
        "hr_bank_account": "string",
        "blood_group_type": "string",
        "father_name": "string",
        "grand_father_name": "string",
        "mother_name": "string",
        "current_address": "string",
        "permanent_address": "string",
        "birthday": "date",
        "place_of_birth": "string",
        "gender": "string",
        "marital": "string",
        "children": "int",
        "completed_police_clearance": "boolean",
        "completed_pikaz_clearance": "boolean",
        "company_id": "bigint",
        "active": "boolean",
        "write_date": "timestamp_ntz",
    },
    "emergency_contacts": {
        "contacts": "bigint",
        "name": "string",
        "relationship": "string",
        "number": "string",
    },
    "employee_references": {
        "empl_id": "bigint",
        "name": "string",
        "job_title": "string",
        "organization": "string",
        "contact_number": "string",
        "email": "string",
        "checked": "boolean",
    },
    "employee_document": {"id": "bigint", "emp_id": "bigint", "file_name": "string"},
    "hr_contract": {
        "id": "bigint",
        "name": "string",
        "active": "boolean",
        "employee_id": "bigint",
        "date_start": "date",
        "date_end": "date",
        "trial_date_end": "date",
        "company_id": "bigint",
        "kanban_state": "string",
        "date_generated_from": "timestamp_ntz",
        "date_generated_to": "timestamp_ntz",
        "legal_leave": "int",
        "sick_leave": "int",
        "transportation": "double",
        "second_shift": "double",
        "site_lunch_allowance": "decimal(14,2)",
        "wage": "decimal(14,2)",
        "state": "string",
        "structure_type_id": "bigint",
        "department_id": "bigint",
        "job_id": "bigint",
    },
    "ir_attachment": {
        "id": "bigint",
        "name": "string",
        "res_model": "string",
        "res_field": "string",
        "res_id": "bigint",
        "store_fname": "string",
        "file_size": "bigint",
        "create_date": "timestamp_ntz",
    },
    "filestore": {"store_fname": "string", "content": "binary"},
    "target_records": {
        "id": "bigint",
        "model": "string",
        "old_id": "bigint",
        "name": "string",
        "active": "boolean",
        "email": "string",
        "phone": "string",
        "parent_id": "bigint",
        "coach_id": "bigint",
        "manager_id": "bigint",
        "create_date": "timestamp_ntz",
    },
}

# Excludes filestore (a packed copy of the file store) and target_records (an export from the target system).
DATABASE_TABLES = tuple(
    name for name in TABLE_SCHEMAS if name not in ("filestore", "target_records")
)

# Source types that can be read losslessly as each declared type.
_COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint"),
    "string": ("char", "varchar"),
    "timestamp_ntz": ("timestamp",),
}

# Accepted source types for columns that the flows convert themselves.
_AMOUNT_TYPES = (
    "decimal",
    "double",
    "float",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "boolean",
    "string",
)
_CONVERTIBLE_TYPES = {
    "place_of_birth": (*_AMOUNT_TYPES, "date", "timestamp_ntz"),
    **dict.fromkeys(
        ("wage", "site_lunch_allowance", "transportation", "second_shift"),
        _AMOUNT_TYPES,
    ),
}


def get_declared_types(
    table: str, column_names: Iterable[str] | None = None
) -> Columns:
    """Return the declared types of the given columns of ``table``, or of all its columns by default."""
    columns = TABLE_SCHEMAS[table]
    return (
        columns
        if column_names is None
        else {name: columns[name] for name in column_names}
    )


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def check_schema(df: DataFrame, table: str, columns: Columns) -> Columns:
    """Validate ``df`` against ``columns`` and return the types to read them as.

    Raises ``SchemaError`` if a column is missing or has an incompatible type. Spark would otherwise read a
    missing column as all nulls, and the migration would silently blank it. Columns that the flows convert
    keep their source type because it affects the conversion, for example how ties are rounded.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    read_types, errors = {}, []
    for name, expected_type in columns.items():
        actual_type = actual_types.get(name)
        if actual_type is None:
            errors.append(f"{name} is absent")
        elif actual_type in (expected_type, "void") or _base_type(
            actual_type
        ) in _COMPATIBLE_TYPES.get(expected_type, ()):
            read_types[name] = expected_type
        elif _base_type(actual_type) in _CONVERTIBLE_TYPES.get(name, ()):
            read_types[name] = actual_type
        else:
            errors.append(f"{name} is {actual_type}, not {expected_type}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return read_types


def _base_type(dtype: str) -> str:
    return dtype.partition("(")[0]
