"""Tests on hand-built mosaics, with expected areas derived from plane geometry."""

import itertools
import math

import pytest

from skyledger.astrometry.mosaics import mosaic_panel_overlaps
from skyledger.sources.archive import Archive
from tests.support import brute_force, parsing
from tests.support.comparing import load_tables, collect_sorted_rows
from tests.support.samples import (
    make_catalog_row,
    make_sidecar_bytes,
    sidecar_of,
    write_archive,
)

# Frame offsets in degrees. Each frame is one degree square.
RING_OFFSETS = [
    offset for offset in itertools.product((-0.8, 0, 0.8), repeat=2) if offset != (0, 0)
]
LAYOUTS = {
    "ring over 0 hours": ((0.0, 20.0, 0), RING_OFFSETS),
    "tilted ring around the pole": ((40.0, 89.9, 30), RING_OFFSETS),
    "horseshoe": (
        (100.0, -40.0, 30),
        [offset for offset in RING_OFFSETS if offset != (0, 0.8)],
    ),
    "dithered pair": ((200.0, 0.0, 0), [(0, 0), (0.001, 0), (0, 0.001), (0.75, 0)]),
}


def compute_frame_pose(ra, dec, rotation, x_offset, y_offset):
    """Return the RA, Dec and position angle of a frame offset in a rotated tangent plane."""

    def tangent_axes(ra, dec):
        return parsing.to_unit_vector(ra + 90, 0), parsing.to_unit_vector(ra, dec + 90)

    sin = math.sin(math.radians(rotation))
    cos = math.cos(math.radians(rotation))
    y_axis = [sin * e + cos * n for e, n in zip(*tangent_axes(ra, dec))]
    x_axis = [cos * e - sin * n for e, n in zip(*tangent_axes(ra, dec))]
    x, y, z = (
        c + math.radians(x_offset) * u + math.radians(y_offset) * v
        for c, u, v in zip(parsing.to_unit_vector(ra, dec), x_axis, y_axis)
    )
    position = math.degrees(math.atan2(y, x)) % 360, math.degrees(
        math.atan2(z, math.hypot(x, y))
    )
    east, north = (
        sum(a * v for a, v in zip(axis, y_axis)) for axis in tangent_axes(*position)
    )
    return *position, math.degrees(math.atan2(east, north))


@pytest.fixture(scope="module")
def measured(spark, tmp_path_factory):
    poses = [
        (name, compute_frame_pose(*origin, *offset))
        for name, (origin, offsets) in LAYOUTS.items()
        for offset in offsets
    ]
    poses += [
        ("dithered pair", (200.0, 0.0, 180.0)),
        ("dithered pair", (20.0, 0.0, 0.0)),
    ]
    rows = [
        make_catalog_row(n, object_name=name, x=1000, y=1000)
        for n, (name, _) in enumerate(poses, 1)
    ]
    for offset in (0, 1.5):
        poses.append(("wide frames", compute_frame_pose(300.0, 50.0, 30, offset, 0)))
        rows.append(
            make_catalog_row(len(poses), object_name="wide frames", x=2000, y=500)
        )
    sidecars = [
        sidecar_of(row, make_sidecar_bytes(*pose, scale=3.6))
        for row, (_, pose) in zip(rows, poses)
    ]
    base_dir = tmp_path_factory.mktemp("mosaics")
    data_dir = write_archive(
        base_dir / "data", frame_catalog=rows, solver_sidecars=sidecars
    )
    panels = (
        mosaic_panel_overlaps(spark, data_dir, base_dir / "work")
        .orderBy("panel_id")
        .collect()
    )
    holes = Archive(spark, data_dir, base_dir / "work").read("mosaic_holes").collect()
    return {
        name: [p for p in panels if p.object_name == name] for name, _ in poses
    }, holes


@pytest.mark.parametrize("name", ["ring over 0 hours", "tilted ring around the pole"])
def test_panel_ring_has_central_hole(measured, name):
    panels, holes = measured[0][name], measured[1]
    mosaic = panels[0]
    assert (len(panels), mosaic.n_panels, mosaic.n_holes) == (8, 8, 1)
    assert mosaic.covered_sq_deg == pytest.approx(2.6**2 - 0.6**2, rel=0.02)
    assert mosaic.hole_sq_deg == pytest.approx(0.6**2, rel=0.02)
    assert [panel.area_sq_deg for panel in panels] == pytest.approx([1] * 8, rel=0.02)
    overlap_shares = sorted(panel.overlap_share for panel in panels)
    assert overlap_shares == pytest.approx([0.36] * 4 + [0.4] * 4, abs=0.02)
    (hole,) = (hole for hole in holes if hole.mosaic_id == mosaic.mosaic_id)
    assert (
        parsing.angular_distance((hole.ra_deg, hole.dec_deg), LAYOUTS[name][0][:2])
        < 0.01
    )


@pytest.mark.parametrize("factor", [4, 10_000])
def test_rejects_solution_with_outlier_pixel_scale(spark, archive_of, work_dir, factor):
    solutions = [
        (compute_frame_pose(10.0, 20.0, 0, *offset), 3.6) for offset in RING_OFFSETS
    ]
    solutions.append((solutions[0][0], 3.6 * factor))
    rows = [
        make_catalog_row(frame_id, x=1000, y=1000)
        for frame_id in range(1, len(solutions) + 1)
    ]
    sidecars = [
        sidecar_of(row, make_sidecar_bytes(*pose, scale))
        for row, (pose, scale) in zip(rows, solutions)
    ]
    data_dir = archive_of(frame_catalog=rows, solver_sidecars=sidecars)
    panels = mosaic_panel_overlaps(spark, data_dir, work_dir).collect()
    assert [panel.area_sq_deg for panel in panels] == pytest.approx([1] * 8, rel=0.02)
    assert {panel.n_holes for panel in panels} == {1}
    rejected_df = Archive(spark, data_dir, work_dir).read("false_solutions")
    assert collect_sorted_rows(rejected_df, "id", "reason") == [(9, "scale_off")]


def test_unenclosed_gap_is_not_a_hole(measured):
    assert {
        (p.n_panels, p.n_holes, p.hole_sq_deg) for p in measured[0]["horseshoe"]
    } == {(7, 0, 0)}


def test_groups_dithered_and_flipped_frames_and_isolates_false_solution(measured):
    panels = measured[0]["dithered pair"]
    assert [(panel.n_frames, panel.n_panels) for panel in panels] == [
        (4, 2),
        (1, 2),
        (1, 1),
    ]
    assert [panel.overlap_share for panel in panels] == pytest.approx(
        [0.25, 0.25, 0], abs=0.02
    )
    assert panels[0].overlap_sq_deg == pytest.approx(0.25, abs=0.02)


def test_footprint_rotates_with_position_angle(measured):
    overlap_shares = [panel.overlap_share for panel in measured[0]["wide frames"]]
    assert overlap_shares == pytest.approx([0.25, 0.25], abs=0.02)


def test_every_named_solved_frame_is_in_one_panel_or_rejected(
    spark, data_dir, work_dir
):
    solutions = brute_force.collect_plate_solutions(load_tables(data_dir))
    eligible_frames = [
        r
        for r in solutions
        if r["object_name"] and r["x"] and r["y"] and r["pixscale"] > 0
    ]
    panels = mosaic_panel_overlaps(spark, data_dir, work_dir).collect()
    n_rejected = Archive(spark, data_dir, work_dir).read("false_solutions").count()
    assert sum(panel.n_frames for panel in panels) + n_rejected == len(eligible_frames)
    assert n_rejected < 0.03 * len(eligible_frames)
    for panel in panels:
        assert 0 <= panel.overlap_share <= 1
        assert 0 < panel.area_sq_deg <= panel.covered_sq_deg + 1e-9
