"""Fingerprints of data and settings, used to detect stale results."""

import copyreg
import hashlib
import logging
import sys
import types
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from pathlib import PurePath

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, to_json

log = logging.getLogger(__name__)

_PRIMITIVE_TYPES = (type(None), bool, int, float, complex, str, bytes)
# Lists and dicts in installed modules are mostly caches and registries, which differ between processes.
_CONSTANT_TYPES = (*_PRIMITIVE_TYPES, tuple, frozenset)
_METHOD_TYPES = (types.FunctionType, staticmethod, classmethod, property)
_LIBRARIES = {*sys.stdlib_module_names, "pyspark", "py4j", __name__.partition(".")[0]}
_INSTALL_FOLDERS = {"site-packages", "dist-packages"}


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so each column's null flag is hashed too."""
    return expr(f"xxhash64({', '.join(f'{name} IS NULL, {name}' for name in columns)})")


def of_rows(rows: DataFrame, by: str = "edition_id") -> dict[int, str]:
    """Return a fingerprint for each ``by`` group. Duplicate rows affect it; row order and partitioning don't."""
    hash_sum = F.sum(row_hash(rows.drop(by).columns).cast("decimal(38, 0)"))
    return {
        key: f"{count}:{checksum}"
        for key, count, checksum in rows.groupBy(by)
        .agg(F.count("*"), hash_sum)
        .collect()
    }


def of_settings(*settings: object) -> str:
    """Return a fingerprint of values, objects and callables that is stable across processes.

    Functions are hashed by name, bytecode, defaults and closure values. For user code, all referenced functions,
    classes and objects are included, across user modules. For installed code, only referenced constants and
    functions from the same module are included. Objects are hashed by class and state, DataFrames by their rows,
    and Columns by their expression. Files that a function reads and modules it imports at runtime are not tracked.
    """
    return hashlib.sha256(
        repr(_CanonicalSerializer().whole(settings)).encode()
    ).hexdigest()[:32]


class _CanonicalSerializer:
    """Converts values to nested lists of primitives. Each named dependency is included once, even if shared."""

    def __init__(self):
        self._named: list[tuple[str, object]] = []
        self._seen: set[tuple[int, str]] = set()

    def whole(self, value: object) -> object:
        # Serializing a dependency may append more to self._named, which this same loop then processes.
        return self._of(value), sorted(
            repr((name, self._of(dependency))) for name, dependency in self._named
        )

    def _of(self, value: object, within: tuple[int, ...] = ()) -> object:
        """Serialize a value recursively. ``within`` holds the IDs of its ancestors, for cycle detection."""
        if isinstance(value, _PRIMITIVE_TYPES):
            return value
        if id(value) in within:
            return "..."
        serialize = partial(self._of, within=(*within, id(value)))
        if isinstance(value, tuple | list):
            return list(map(serialize, value))
        if isinstance(value, Mapping | set | frozenset):
            return sorted(
                map(serialize, value.items() if isinstance(value, Mapping) else value),
                key=repr,
            )
        return serialize(self._parts(value))

    def _parts(self, value: object) -> object:
        match value:
            case types.ModuleType():
                return value.__name__
            case type():
                self._follow_members(value)
                return value.__module__, value.__qualname__
            case types.CodeType():
                return value.co_code, value.co_consts, value.co_names
            case types.FunctionType():
                self._follow_globals(value)
                closure_values = [
                    cell.cell_contents for cell in value.__closure__ or ()
                ]
                return (
                    value.__qualname__,
                    value.__code__,
                    value.__defaults__,
                    value.__kwdefaults__,
                    closure_values,
                )
            case types.MethodType():
                return value.__func__, value.__self__
            case property():
                return value.fget
            case DataFrame():
                json_df = value.select(
                    lit(0).alias("part"), to_json(struct("*")).alias("content")
                )
                return value.schema.simpleString(), of_rows(json_df, "part")
            case Column():
                return str(value)
            case SparkSession() | SparkContext():
                return type(value)
        return getattr(value, "__wrapped__", None) or _get_pickle_state(value)

    def _follow_members(self, cls: type) -> None:
        for owner in (
            base for base in cls.__mro__ if not _is_installed(base.__module__)
        ):
            for name, member in vars(owner).items():
                if isinstance(member, _METHOD_TYPES) or not (
                    name.endswith("_") or name.startswith("_abc_")
                ):
                    self._follow(owner, f"{owner.__qualname__}.{name}", member)

    def _follow_globals(self, function: types.FunctionType) -> None:
        names = _get_referenced_names(function.__code__)
        namespaces = [function.__globals__]
        is_installed = _is_installed(function.__globals__.get("__name__"))
        for namespace in namespaces:
            for name in names & namespace.keys():
                value = namespace[name]
                is_constant_or_module_function = isinstance(
                    value, _CONSTANT_TYPES
                ) or _is_defined_in(namespace, value)
                if is_constant_or_module_function or not is_installed:
                    self._follow(
                        namespace, f"{namespace.get('__name__')}.{name}", value
                    )
                if isinstance(value, types.ModuleType) and not _is_installed(
                    value.__name__
                ):
                    if all(vars(value) is not other for other in namespaces):
                        namespaces.append(vars(value))

    def _follow(self, owner: object, name: str, value: object) -> None:
        if (id(owner), name) not in self._seen:
            self._seen.add((id(owner), name))
            self._named.append((name, value))


def _get_pickle_state(value: object) -> object:
    """Return an object's pickle state as components rather than bytes, so set order can't affect the fingerprint."""
    try:
        reduced = copyreg.dispatch_table.get(
            type(value), lambda obj: obj.__reduce_ex__(4)
        )(value)
    except TypeError:
        log.warning(
            "a %s has no state to record, so a change to it will redo nothing",
            type(value).__name__,
        )
        return type(value)
    if isinstance(reduced, str):
        return reduced
    return type(value), [
        list(part) if isinstance(part, Iterator) else part for part in reduced[1:]
    ]


def _get_referenced_names(code: types.CodeType) -> set[str]:
    nested_names = (
        _get_referenced_names(constant)
        for constant in code.co_consts
        if isinstance(constant, types.CodeType)
    )
    return set(code.co_names).union(*nested_names)


def _is_defined_in(namespace: dict[str, object], value: object) -> bool:
    return isinstance(value, types.FunctionType) and value.__globals__ is namespace


def _is_installed(module_name: str | None) -> bool:
    path_parts = PurePath(
        getattr(sys.modules.get(module_name), "__file__", None) or ""
    ).parts
    return (module_name or "").partition(".")[
        0
    ] in _LIBRARIES or not _INSTALL_FOLDERS.isdisjoint(path_parts)
