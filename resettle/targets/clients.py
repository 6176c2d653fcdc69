"""Built-in clients: one for an XML-RPC application and one for offline dry runs."""

import hashlib
import xmlrpc.client
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPConnection, HTTPException
from typing import Any
from urllib.parse import urlsplit

from resettle.targets.models import (
    ATTACHMENT,
    CONTRACT,
    EMPLOYEE,
    FIELDS,
    OWNER_FOREIGN_KEYS,
)
from resettle.targets.sender import DeliveryConfig, ExistingId, Record

# HTTP statuses that indicate a transient server or proxy failure.
_RETRYABLE_STATUSES = (
    HTTPStatus.TOO_MANY_REQUESTS,
    HTTPStatus.BAD_GATEWAY,
    HTTPStatus.SERVICE_UNAVAILABLE,
    HTTPStatus.GATEWAY_TIMEOUT,
)

# Fields where false is a real value rather than a placeholder for null.
_BOOLEAN_FIELDS = {
    name
    for fields in FIELDS.values()
    for name, dtype in fields.items()
    if dtype == "boolean"
}


class RefusedError(Exception):
    """The application rejected a request because of its contents."""


@dataclass(frozen=True)
class XmlRpcLogin:
    """Connection settings and credentials for an application's XML-RPC interface.

    Retried records are deduplicated on ``old_id``, which contacts, referees and files do not have.
    If their models have the text field ``key_field``, it stores their idempotency key. Otherwise, a lost
    response may result in duplicates. ``timeout`` is the response timeout in seconds.
    """

    url: str
    database: str
    user: str
    password: str = field(repr=False)
    key_field: str = "x_migration_key"
    timeout: float = 600

    def connect(self) -> "XmlRpcClient":
        """Return an authenticated client. Pass this method, uncalled, as ``DeliveryConfig.connect``."""
        return XmlRpcClient(self, self.transport())

    def transport(self) -> xmlrpc.client.Transport:
        """Return a transport for the URL with a timeout, which the standard transport lacks."""
        timeout = self.timeout
        use_https = urlsplit(self.url).scheme == "https"

        class TimeoutTransport(
            xmlrpc.client.SafeTransport if use_https else xmlrpc.client.Transport
        ):
            def make_connection(self, host: str) -> HTTPConnection:
                connection = super().make_connection(host)
                connection.timeout = timeout
                return connection

        return TimeoutTransport()


class _Marshaller(xmlrpc.client.Marshaller):
    """Serializes integers beyond 32 bits as ``i8``, which the standard library reads but cannot write."""

    def dump_integer(self, value: int, write: Callable[[str], None]) -> None:
        tag = "int" if xmlrpc.client.MININT <= value <= xmlrpc.client.MAXINT else "i8"
        write(f"<value><{tag}>{value}</{tag}></value>")

    dispatch = {**xmlrpc.client.Marshaller.dispatch, int: dump_integer}


def to_xml(values: tuple) -> str:
    """Serialize values as XML-RPC parameters, escaping carriage returns so they are not parsed as line feeds."""
    return _Marshaller(allow_none=True).dumps(values).replace("\r", "&#13;")


class XmlRpcClient:
    """An authenticated client for an application that exposes its models through ``execute_kw``."""

    refusal = RefusedError

    def __init__(self, login: XmlRpcLogin, transport: xmlrpc.client.Transport):
        self._login = login
        self._transport = transport
        self._known_fields: dict[str, list[str]] = {}
        self._user_id = None
        try:
            self._user_id = self._request(
                "common", "authenticate", login.database, login.user, login.password, {}
            )
        finally:
            if not self._user_id:
                self.close()
        if not self._user_id:
            raise PermissionError(f"{login.url} did not accept the user {login.user}")

    def create(self, model: str, records: Mapping[str, Record]) -> Sequence[int]:
        rows = list(records.values())
        if all(row.get("old_id") is not None for row in rows):
            key_field = "old_id"
        elif (key_field := self._login.key_field) in self._fields(model):
            rows = [{**record, key_field: key} for key, record in records.items()]
        else:
            return self._write(model, "create", [rows])

        # Sort by descending id so that the lowest id is kept for duplicate keys.
        existing = self._search(
            model,
            [[key_field, "in", [row[key_field] for row in rows]]],
            [key_field],
            order="id desc",
        )
        ids_by_key = {
            record[key_field]: ExistingId(record["id"]) for record in existing
        }
        if new_rows := [row for row in rows if row[key_field] not in ids_by_key]:
            ids_by_key.update(
                zip(
                    (row[key_field] for row in new_rows),
                    self._write(model, "create", [new_rows]),
                )
            )
        return [ids_by_key[row[key_field]] for row in rows]

    def update(
        self, model: str, records: Mapping[str, Record]
    ) -> Sequence[int | Exception]:
        results = []
        for record in records.values():
            try:
                self._write(
                    model,
                    "write",
                    [
                        [record["id"]],
                        {name: record[name] for name in record if name != "id"},
                    ],
                )
                results.append(record["id"])
            except RefusedError as error:
                results.append(error)
        return results

    def remove(self, model: str, records: Mapping[str, Record]) -> Sequence[int]:
        ids = [record["id"] for record in records.values()]
        if existing_ids := [
            record["id"] for record in self._search(model, [["id", "in", ids]], ["id"])
        ]:
            self._write(model, "unlink", [existing_ids])
        return ids

    def models(self) -> Mapping[str, Collection[str]]:
        model_fields = {}
        for model in FIELDS:
            try:
                model_fields[model] = [
                    "key" if name == self._login.key_field else name
                    for name in self._fields(model)
                ]
            except xmlrpc.client.Fault:
                # The contact, referee and document models are add-ons that may not be installed yet.
                if model not in OWNER_FOREIGN_KEYS:
                    raise
        return model_fields

    def id_span(
        self, model: str, ids: range | None = None, since: str | None = None
    ) -> range:
        conditions = self._conditions(model, ids, since)
        bounds = [
            self._search(model, conditions, ["id"], order=order, limit=1)
            for order in ("id", "id desc")
        ]
        return (
            range(bounds[0][0]["id"], bounds[1][0]["id"] + 1)
            if all(bounds)
            else range(0)
        )

    def read(
        self,
        model: str,
        fields: Sequence[str],
        ids: range,
        limit: int,
        since: str | None = None,
    ) -> list[Record]:
        field_map = {
            name: self._login.key_field if name == "key" else name
            for name in ("id", *fields)
        }
        page = self._search(
            model,
            self._conditions(model, ids, since),
            list(field_map.values()),
            order="id",
            limit=limit,
        )
        return [
            {name: self._plain(name, record[field_map[name]]) for name in field_map}
            for record in page
        ]

    def last_change(self, model: str) -> str | None:
        conditions = [*self._conditions(model), ["write_date", "!=", False]]
        latest = self._search(
            model, conditions, ["write_date"], order="write_date desc", limit=1
        )
        return latest[0]["write_date"] if latest else None

    def count(self, model: str) -> int:
        return self._call(
            model,
            "search_count",
            [self._conditions(model)],
            context={"active_test": False},
        )

    def close(self) -> None:
        self._transport.close()

    @staticmethod
    def _conditions(
        model: str, ids: range | None = None, since: str | None = None
    ) -> list:
        """Build the search filters. Only contract attachments are in scope for the migration."""
        return [
            *([["res_model", "=", CONTRACT]] if model == ATTACHMENT else []),
            *(
                []
                if ids is None
                else [["id", ">=", ids.start], ["id", "<=", ids.stop - 1]]
            ),
            *([["write_date", ">", since]] if since else []),
        ]

    @staticmethod
    def _plain(name: str, value: Any) -> Any:
        """Normalize a value. The application sends null as false and a foreign key as ``[id, label]``."""
        if isinstance(value, list):
            return value[0]
        return None if value is False and name not in _BOOLEAN_FIELDS else value

    def _fields(self, model: str) -> list[str]:
        if model not in self._known_fields:
            names = self._call(model, "fields_get", [], attributes=["type"])
            self._known_fields[model] = [name for name in names if name != "key"]
        return self._known_fields[model]

    def _search(
        self, model: str, conditions: list, fields: Sequence[str], **options: Any
    ) -> list[Record]:
        include_archived = {"active_test": False}
        return self._call(
            model,
            "search_read",
            [conditions],
            fields=list(fields),
            context=include_archived,
            **options,
        )

    def _write(self, model: str, method: str, args: list) -> Any:
        try:
            return self._call(model, method, args)
        except xmlrpc.client.Fault as fault:
            raise RefusedError(fault.faultString) from fault

    def _call(self, model: str, method: str, args: list, **kwargs: Any) -> Any:
        credentials = self._login.database, self._user_id, self._login.password
        return self._request(
            "object", "execute_kw", *credentials, model, method, args, kwargs
        )

    def _request(self, service: str, method: str, *args: Any) -> Any:
        endpoint = urlsplit(f"{self._login.url}/xmlrpc/2/{service}")
        body = f"<?xml version='1.0'?><methodCall><methodName>{method}</methodName>{to_xml(args)}</methodCall>"
        try:
            return self._transport.request(
                endpoint.netloc, endpoint.path, body.encode()
            )[0]
        except HTTPException as error:
            raise ConnectionError(
                f"the answer from {self._login.url} broke off"
            ) from error
        except xmlrpc.client.ProtocolError as error:
            if error.errcode in _RETRYABLE_STATUSES:
                raise ConnectionError(
                    f"{self._login.url} is busy: {error.errcode} {error.errmsg}"
                ) from error
            raise


class DryRunClient:
    """A client that stores nothing, for testing a delivery before the application is ready.

    Like the application, it rejects any request containing an employee with a blank name. Its ids depend
    only on the record, so they are deterministic across tasks and runs, and differ from the legacy ids.
    """

    refusal = RefusedError

    # Multiplying by an odd number permutes the positive 63-bit integers.
    _SCRAMBLE = 0x9E3779B97F4A7C15

    def create(self, model: str, records: Mapping[str, Record]) -> Sequence[int]:
        self._validate(model, records)
        return [
            self._number(key, record) * self._SCRAMBLE % 2**63
            for key, record in records.items()
        ]

    def update(self, model: str, records: Mapping[str, Record]) -> Sequence[int]:
        self._validate(model, records)
        return [record["id"] for record in records.values()]

    def remove(self, model: str, records: Mapping[str, Record]) -> Sequence[int]:
        return [record["id"] for record in records.values()]

    def models(self) -> Mapping[str, Collection[str]]:
        return {}

    @staticmethod
    def _validate(model: str, records: Mapping[str, Record]) -> None:
        names = (
            record["name"] or "" for record in records.values() if "name" in record
        )
        if model == EMPLOYEE and not all(name.strip(" ") for name in names):
            raise RefusedError("an employee needs a name")

    @staticmethod
    def _number(key: str, record: Record) -> int:
        if (record.get("old_id") or 0) > 0:
            return record["old_id"]
        return int.from_bytes(hashlib.blake2b(key.encode(), digest_size=8).digest()) | 1


DRY_RUN_DELIVERY = DeliveryConfig(DryRunClient, "a rehearsal")
