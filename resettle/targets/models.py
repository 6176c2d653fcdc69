"""The target's ten models and their fields."""

from collections.abc import Mapping

from resettle.sources.schemas import TABLE_SCHEMAS, Columns

COMPANY = "res.company"
PARTNER = "res.partner"
JOB = "hr.job"
DEPARTMENT = "hr.department"
EMPLOYEE = "hr.employee"
CONTRACT = "hr.contract"
EMERGENCY_CONTACT = "emergency.contact"
REFEREE = "employee.reference"
DOCUMENT = "employee.document"
ATTACHMENT = "ir.attachment"

# Models referenced by foreign keys, mapped to the legacy table that their ``old_id`` refers to.
LEGACY_TABLES = {
    JOB: "hr_job",
    DEPARTMENT: "hr_department",
    EMPLOYEE: "hr_employee",
    CONTRACT: "hr_contract",
}

# Child models that require an owner, mapped to (foreign key, owner model).
OWNER_FOREIGN_KEYS = {
    EMERGENCY_CONTACT: ("contact_id", EMPLOYEE),
    REFEREE: ("employee_id", EMPLOYEE),
    DOCUMENT: ("employee_id", EMPLOYEE),
    ATTACHMENT: ("res_id", CONTRACT),
}

# The model that each foreign key references. None marks a self-referencing key.
REFERENCED_MODELS = {
    "parent_id": None,
    "coach_id": EMPLOYEE,
    "manager_id": EMPLOYEE,
    "employee_id": EMPLOYEE,
    "department_id": DEPARTMENT,
    "job_id": JOB,
}

# Employee photos are stored in a separate table, keyed by id, so that other updates need not rewrite them.
PHOTO_FIELD = "image_1920"
PHOTOS_TABLE = f"{EMPLOYEE}.{PHOTO_FIELD}"

# The table that holds an export of the target's records, and the models that it covers.
EXPORT_TABLE = "target_records"
EXPORTED_MODELS = (COMPANY, PARTNER, *LEGACY_TABLES)

# Maps legacy employee field names to their names in the target.
RENAMED_EMPLOYEE_FIELDS = {
    "hr_bank_account": "bank_account",
    "blood_group_type": "blood_group",
}

AMOUNT_FIELDS = ("wage", "site_lunch_allowance", "transportation", "second_shift")


def _derive_target_columns(table: str, *exclude: str) -> Columns:
    """Map a legacy table's schema to the target schema, with dates as strings and amounts as integers."""
    return {
        RENAMED_EMPLOYEE_FIELDS.get(name, name): (
            "int"
            if name in AMOUNT_FIELDS
            else "string" if dtype in ("date", "timestamp_ntz") else dtype
        )
        for name, dtype in TABLE_SCHEMAS[table].items()
        if name not in exclude
    }


# The fields that a migration may set.
FIELDS: Mapping[str, Columns] = {
    COMPANY: _derive_target_columns("res_company", "id"),
    PARTNER: _derive_target_columns("res_partner", "id"),
    JOB: {
        "old_id": "bigint",
        **_derive_target_columns("hr_job", "id"),
        "active": "boolean",
    },
    DEPARTMENT: {"old_id": "bigint", **_derive_target_columns("hr_department", "id")},
    EMPLOYEE: {
        "old_id": "bigint",
        **_derive_target_columns("hr_employee", "id", "write_date"),
        PHOTO_FIELD: "string",
    },
    CONTRACT: {
        "old_id": "bigint",
        **_derive_target_columns("hr_contract", "id"),
        "contract_approver": "bigint",
    },
    EMERGENCY_CONTACT: {
        "contact_id": "bigint",
        **_derive_target_columns("emergency_contacts", "contacts"),
    },
    REFEREE: {
        "employee_id": "bigint",
        **_derive_target_columns("employee_references", "empl_id"),
    },
    DOCUMENT: {"employee_id": "bigint", "name": "string", "document": "string"},
    ATTACHMENT: {
        "res_id": "bigint",
        "res_model": "string",
        "name": "string",
        "datas": "string",
    },
}

# The fields that hold encoded files.
PAYLOAD_FIELDS = (PHOTO_FIELD, "document", "datas")

_RECORD_COLUMNS = {
    name: dtype
    for name, dtype in TABLE_SCHEMAS["target_records"].items()
    if name != "model"
}
_FILE_COLUMNS = {"attachment_id": "bigint", "file_size": "bigint"}

# The export stores an employee's work email and phone under these generic column names.
EXPORTED_EMPLOYEE_FIELDS = {"email": "work_email", "phone": "work_phone"}


def get_foreign_keys(model: str) -> dict[str, str]:
    """Return a model's foreign keys, each mapped to the model it references."""
    return {
        key: ref_model or model
        for key, ref_model in REFERENCED_MODELS.items()
        if key in FIELDS[model]
    }


def stored_columns(model: str) -> Columns:
    """Return the schema of a model's table: its id, fields and metadata columns."""
    columns = {"id": "bigint", **FIELDS[model]}
    columns.pop(PHOTO_FIELD, None)
    if model in (DOCUMENT, ATTACHMENT):
        columns |= _FILE_COLUMNS
    if model in EXPORTED_MODELS:
        renames = EXPORTED_EMPLOYEE_FIELDS if model == EMPLOYEE else {}
        columns |= {
            renames.get(name, name): dtype for name, dtype in _RECORD_COLUMNS.items()
        }
    return columns | {"create_date": "timestamp_ntz"}
