"""Resolve which declared tables a run covers, their commit groups and their execution order.

This module operates on the caller's `TableSpec` objects, one per table that will launch Spark jobs.
`evenkeel.plans` provides the same planning for entire data dictionaries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from graphlib import CycleError, TopologicalSorter
from statistics import mean

from evenkeel.codes import CycleHandling, Direction, IssueType, Severity
from evenkeel.model import AUTO_FK_LINEAGE, Policy, TableConfig, TableSpec
from evenkeel.operators.compatibility import Issue

SpecLookup = Callable[[str], TableSpec]


@dataclass(frozen=True)
class Scope:
    """The tables in a run, the configs of all known tables, and the newly registered configs."""

    names: list[str]
    settings: Mapping[str, TableConfig]
    registered: Mapping[str, TableConfig] = field(default_factory=dict)
    issues: list[Issue] = field(default_factory=list)


def find_reachable(
    start_nodes: Iterable[str], get_neighbours: Callable[[str], Iterable[str]]
) -> set[str]:
    visited, frontier = set(), set(start_nodes)
    while frontier:
        visited |= frontier
        frontier = {
            neighbour for node in frontier for neighbour in get_neighbours(node)
        } - visited
    return visited


def with_ancestors(scope: Scope, get_spec: SpecLookup, enrol: bool) -> Scope:
    """Add configured ancestor tables to a scope. If `enrol` is set, also register and add unconfigured ones."""
    lineage = find_reachable(scope.names, lambda name: get_spec(name).parents)
    configured = {
        name: scope.settings[name] for name in lineage if name in scope.settings
    }

    directions = defaultdict(set)
    for child, config in configured.items():
        if config.active:
            for name in find_reachable(
                [child], lambda name: get_spec(name).parents - configured.keys()
            ):
                directions[name].add(config.policy.direction)

    def derive_config(name: str) -> TableConfig:
        direction = (
            min(directions[name])
            if len(directions[name]) == 1
            else Direction.BIDIRECTIONAL
        )
        return TableConfig(Policy(direction), updated_by=AUTO_FK_LINEAGE)

    enrolled = (
        {name: derive_config(name) for name in sorted(lineage - configured.keys())}
        if enrol
        else {}
    )
    disabled = sorted(name for name, config in configured.items() if not config.active)
    issues = [
        Issue(
            name, IssueType.FK_PARENT_ENROLLED, detail_a=enrolled[name].policy.direction
        )
        for name in enrolled
    ]
    issues += [Issue(name, IssueType.FK_PARENT_DISABLED) for name in disabled]
    return Scope(
        sorted([*configured, *enrolled]),
        {**scope.settings, **enrolled},
        {**scope.registered, **enrolled},
        scope.issues + issues,
    )


def topological_sort(
    names: Iterable[str], get_spec: SpecLookup
) -> tuple[list[str], list[str]]:
    """Return the sortable tables in parent-first order, and the tables in or downstream of a cycle.

    A self-referencing table does not count as a cycle, because all its rows are written in one step.
    """
    names = set(names)
    sorter = TopologicalSorter({name: get_spec(name).parents & names for name in names})
    with suppress(CycleError):
        sorter.prepare()
    ordered = []
    while ready := sorted(sorter.get_ready()):
        ordered += ready
        sorter.done(*ready)
    return ordered, sorted(names.difference(ordered))


def build_commit_groups(
    configs: Mapping[str, TableConfig],
    get_spec: SpecLookup,
    cycle_handling: CycleHandling,
) -> tuple[list[list[str]], list[Issue]]:
    """Group tables linked by foreign keys, sort by mean priority and report cycles. Blocked groups are excluded."""
    adjacency = defaultdict(set)
    for child in configs:
        for parent in get_spec(child).parents & configs.keys():
            adjacency[child].add(parent)
            adjacency[parent].add(child)

    groups, issues, remaining = [], [], set(configs)
    while remaining:
        component = find_reachable([remaining.pop()], adjacency.__getitem__)
        remaining -= component
        ordered, unresolved = topological_sort(component, get_spec)
        fks = [
            fk
            for name in unresolved
            for fk in get_spec(name).foreign_keys
            if fk.parent in component - {name}
        ]
        deferrable = all(fk.deferrable for fk in fks)
        if not deferrable and cycle_handling is CycleHandling.BLOCK:
            issues += [
                Issue(name, IssueType.FK_CYCLE_NOT_DEFERRABLE, Severity.BLOCKING)
                for name in sorted(component)
            ]
            continue
        issue_type = (
            IssueType.FK_CYCLE_DEFERRABLE
            if deferrable
            else IssueType.FK_CYCLE_HANDLED_BY_DISABLE
        )
        issues += [Issue(name, issue_type) for name in unresolved]
        groups.append(ordered + unresolved)
    groups.sort(
        key=lambda group: (mean(configs[name].priority for name in group), min(group))
    )
    return groups, issues
