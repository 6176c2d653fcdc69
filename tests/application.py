"""A fake application for tests. It handles XML-RPC in-process and stores its records in SQLite."""

import json
import operator
import sqlite3
import xmlrpc.client
from contextlib import closing, contextmanager
from datetime import datetime, timedelta
from functools import partial

from resettle.targets.clients import XmlRpcClient, XmlRpcLogin, to_xml
from resettle.targets.models import FIELDS, OWNER_FOREIGN_KEYS
from resettle.targets.sender import DeliveryConfig

# Dummy credentials for tests only.
LOGIN = XmlRpcLogin("http://application.invalid", "test", "tester", "not-a-password")

BUILT_IN_IDS = {
    "res.company": [1],
    "res.partner": [1],
    "hr.department": [1, 2],
    "hr.employee": [1],
}
COMPARISONS = {
    "in": lambda value, values: value in values,
    ">=": operator.ge,
    "<=": operator.le,
}
COMPARISONS |= {"=": operator.eq, "!=": operator.ne, ">": operator.gt}
INSTALLED_AT = datetime(2024, 5, 1, 8)


class FakeApplication(xmlrpc.client.Transport):
    """Assigns ids in increments of three and rejects any request containing an unnamed employee or the name "Bad".

    Only the models in ``keyed`` have a delivery key field. The clock advances one second per write.
    """

    def __init__(self, path, keyed=tuple(OWNER_FOREIGN_KEYS), ids_above=0):
        super().__init__()
        self.path = str(path)
        self.keyed = keyed
        self.ids_above = ids_above
        with self._transaction() as database:
            database.execute(
                "CREATE TABLE records (model, id, fields, written, PRIMARY KEY (model, id))"
            )
            database.execute("CREATE TABLE calls (size)")
            database.execute("CREATE TABLE writes (model, id)")
            database.execute(
                "CREATE TABLE state AS SELECT 0 AS clock, 0 AS open, 0 AS most_open"
            )
            for model, ids in BUILT_IN_IDS.items():
                database.executemany(
                    "INSERT INTO records VALUES (?, ?, '{}', 0)",
                    [(model, key) for key in ids],
                )

    def delivery(self, **overrides):
        return DeliveryConfig(
            partial(XmlRpcClient, LOGIN, self), **{"connections": 2, **overrides}
        )

    def connections(self):
        """Return the current and peak number of authenticated clients."""
        with self._transaction() as database:
            return database.execute("SELECT open, most_open FROM state").fetchone()

    def close(self):
        with self._transaction() as database:
            database.execute("UPDATE state SET open = open - 1")

    def records(self, model):
        with self._transaction() as database:
            return self._records(database, model)

    def call_sizes(self):
        with self._transaction() as database:
            return [size for (size,) in database.execute("SELECT size FROM calls")]

    def writes(self):
        with self._transaction() as database:
            return sorted(database.execute("SELECT model, id FROM writes"))

    def request(self, host, handler, request_body, verbose=False):
        params, rpc_method = xmlrpc.client.loads(request_body)
        with self._transaction() as database:
            if rpc_method == "authenticate":
                database.execute(
                    "UPDATE state SET open = open + 1, most_open = max(most_open, open + 1)"
                )
                return (params[2] == LOGIN.password and 7,)
            model, method, args, kwargs = params[3:]
            result = getattr(self, f"_{method}")(database, model, *args, **kwargs)
        return xmlrpc.client.loads(to_xml((result,)))[0]

    @contextmanager
    def _transaction(self):
        with closing(sqlite3.connect(self.path, timeout=60)) as database, database:
            database.execute("PRAGMA synchronous = OFF")
            database.execute("BEGIN IMMEDIATE")
            yield database

    def _records(self, database, model):
        rows = database.execute(
            "SELECT id, fields FROM records WHERE model = ? ORDER BY id", [model]
        )
        return [{**json.loads(fields), "id": key} for key, fields in rows]

    def _tick(self, database):
        return database.execute(
            "UPDATE state SET clock = clock + 1 RETURNING clock"
        ).fetchall()[0][0]

    def _create(self, database, model, records):
        if unknown := set().union(*records) - self._fields_get(database, model).keys():
            raise xmlrpc.client.Fault(1, f"Invalid fields {unknown}")
        if model == "hr.employee" and not all(
            (record["name"] or "").strip(" ") for record in records
        ):
            raise xmlrpc.client.Fault(1, "The name is required")
        if any(record.get("name") == "Bad" for record in records):
            raise xmlrpc.client.Fault(1, "The name is not allowed")
        [(max_id,)] = database.execute(
            "SELECT coalesce(max(id), 0) FROM records WHERE model = ?", [model]
        )
        rows = [
            (model, max(max_id, self.ids_above) + 3 * n, json.dumps(record))
            for n, record in enumerate(records, 1)
        ]
        database.executemany(
            f"INSERT INTO records VALUES (?, ?, ?, {self._tick(database)})", rows
        )
        database.execute("INSERT INTO calls VALUES (?)", [len(records)])
        return [key for _, key, _ in rows]

    def _write(self, database, model, ids, values):
        if values.get("name") == "Bad":
            raise xmlrpc.client.Fault(1, "The name is not allowed")
        database.execute("INSERT INTO writes VALUES (?, ?)", [model, *ids])
        where = "WHERE model = ? AND id = ?"
        key = [model, *ids]
        [(fields,)] = database.execute(f"SELECT fields FROM records {where}", key)
        update_params = [json.dumps(json.loads(fields) | values), self._tick(database)]
        database.execute(
            f"UPDATE records SET fields = ?, written = ? {where}",
            [*update_params, *key],
        )
        return True

    def _unlink(self, database, model, ids):
        database.executemany(
            "DELETE FROM records WHERE model = ? AND id = ?",
            [(model, key) for key in ids],
        )
        return True

    def _fields_get(self, database, model, attributes=()):
        key_field = [LOGIN.key_field] * (model in self.keyed)
        return {
            name: {}
            for name in (*FIELDS[model], "id", "create_date", "write_date", *key_field)
        }

    def _search_count(self, database, model, conditions, context):
        return len(self._search_read(database, model, conditions, [], context))

    def _search_read(
        self, database, model, conditions, fields, context, order="id", limit=None
    ):
        def serialize(name, value):
            is_foreign_key = name.endswith("_id") and name != "old_id"
            return (
                False
                if value is None
                else [value, "a label"] if is_foreign_key else value
            )

        ticks = database.execute(
            "SELECT id, written FROM records WHERE model = ?", [model]
        )
        write_dates = {
            key: str(INSTALLED_AT + timedelta(seconds=tick)) for key, tick in ticks
        }
        timestamped_records = (
            {
                "create_date": str(INSTALLED_AT),
                "write_date": write_dates[record["id"]],
                **record,
            }
            for record in self._records(database, model)
        )
        matches = [
            record
            for record in timestamped_records
            if all(
                COMPARISONS[op](record.get(name), value)
                for name, op, value in conditions
            )
            and (record.get("active", True) or not context.get("active_test", True))
        ]
        matches.sort(
            key=operator.itemgetter(order.split()[0]), reverse=order.endswith(" desc")
        )
        return [
            {name: serialize(name, record.get(name)) for name in ("id", *fields)}
            for record in matches[:limit]
        ]
