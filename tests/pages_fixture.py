"""Made-up landed API pages covering the awkward cases of the listing format.

Every project, VM, disk and snapshot here is invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from fleetscope import schemas

P0 = dt.datetime(2024, 3, 1, 10, 0, 0)
I0 = dt.datetime(2024, 3, 1, 10, 0, 5)
URL = "https://compute.example.invalid/v1/projects"


def _zone(p, z):
    return f"{URL}/{p}/zones/{z}"


PROJECTS = {"projects": [
    {"projectId": "p1", "lifecycleState": "ACTIVE"},
    {"projectId": "p2", "lifecycleState": "DELETE_REQUESTED"},
    {"projectId": "p3", "lifecycleState": "ACTIVE"},
    {"projectId": "p4"},
]}

INSTANCES_P1 = {"items": {
    "zones/z1": {"instances": [
        {"id": "101", "name": "web", "status": "RUNNING", "machineType": f"{_zone('p1', 'z1')}/machineTypes/m-small",
         "zone": _zone("p1", "z1"), "creationTimestamp": "2024-01-01T23:30:00.000-02:00",
         "lastStartTimestamp": "2024-02-01T10:00:00Z", "labels": {"usage": "prod", "function": "web"},
         "networkInterfaces": [{"networkIP": "10.0.0.5"}, {"networkIP": "10.0.0.6"}]},
        {"id": "18446744073709551615", "name": "edge", "status": "RUNNING", "zone": _zone("p1", "z1")},
        {"id": "18446744073709551616", "name": "too-big", "status": "RUNNING"},
        {"id": "102", "status": "RUNNING"},
        {"name": "no-id", "status": "RUNNING"},
    ]},
    "zones/z2": {"warning": {"code": "NO_RESULTS_ON_PAGE"}},
}}

DISKS_P1 = {"items": {"zones/z1": {"disks": [
    {"id": "201", "name": "web", "sizeGb": "100", "type": f"{_zone('p1', 'z1')}/diskTypes/pd-ssd",
     "zone": _zone("p1", "z1"), "users": [f"{_zone('p1', 'z1')}/instances/web"],
     "labels": {"usage": "prod"}},
    {"id": "202", "name": "shared", "sizeGb": "50", "type": f"{_zone('p1', 'z1')}/diskTypes/pd-ssd",
     "zone": _zone("p1", "z1"),
     "users": [f"{_zone('p1', 'z1')}/instances/a", f"{_zone('p1', 'z1')}/instances/b"]},
    {"id": "203", "name": "loose", "type": f"{_zone('p1', 'z1')}/diskTypes/pd-standard", "zone": _zone("p1", "z1")},
]}}}

SNAPSHOTS_P1 = {"items": [
    {"id": "301", "name": "s1", "status": "READY", "diskSizeGb": "100", "storageBytes": "1073741824",
     "creationTimestamp": "2024-02-28T01:00:00.000+05:30", "sourceDisk": f"{_zone('p1', 'z1')}/disks/web"},
    {"id": "302", "name": "s2", "status": "CREATING", "diskSizeGb": "100",
     "creationTimestamp": "2024-02-28T01:00:00Z", "sourceDisk": "projects/p1/zones/z1/disks/web"},
]}

DISKS_P3 = {"items": {"zones/z9": {"disks": [
    {"id": "401", "name": "d", "sizeGb": "10", "zone": _zone("p3", "z9"),
     "users": [f"{_zone('p3', 'z9')}/instances/b", f"{_zone('p3', 'z9')}/instances/c"]},
    {"id": "402", "name": "e", "sizeGb": "10", "zone": _zone("p3", "z9"),
     "users": [f"{_zone('p3', 'z9')}/instances/x", f"{_zone('p3', 'z9')}/instances/y"]},
]}}}


def page_rows():
    dump = json.dumps
    return [
        ("p1", "projects", 0, dump(PROJECTS), P0),
        ("p1", "projects", 1, '{"projects": [{"projectId": "p9", "lifecy', P0),  # truncated body
        ("p1", "instances", 0, dump(INSTANCES_P1), I0),
        ("p1", "instances", 0, dump(INSTANCES_P1), I0),  # landed twice
        ("p1", "instances", 1, '{"items": {"zones/z1": {"instances": [{"id": "1', I0),  # truncated body
        ("p2", "instances", 0, dump(INSTANCES_P1), I0),  # project not active
        ("p3", "instances", 0, dump({"kind": "compute#instanceAggregatedList"}), I0),  # no items
        ("p1", "disks", 0, dump(DISKS_P1), I0),
        ("p3", "disks", 0, dump(DISKS_P3), I0),
        ("p1", "snapshots", 0, dump(SNAPSHOTS_P1), I0),
    ]


def pages_df(spark, rows=None):
    return spark.createDataFrame(rows or page_rows(), schemas.LANDED_PAGES)
