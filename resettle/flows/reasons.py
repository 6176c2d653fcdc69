"""Reason codes that flows record for rejected rows."""

EMPLOYEE_UNMAPPED = "employee_unmapped"
OWNER_UNMAPPED = "owner_unmapped"
FILE_MISSING = "file_missing"
FILE_UNREADABLE = "file_unreadable"
EMPTY_FILE = "empty_file"
TARGET_MISSING = "target_missing"
NAME_MISSING = "name_missing"

# The only constraint the target is known to enforce.
NAME_REQUIRED = {NAME_MISSING: "name IS NULL OR trim(name) = ''"}
