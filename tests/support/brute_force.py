"""Row-by-row reference implementations of the jobs that cannot be expressed in SQL.

Each job takes the input tables as lists of dicts.
"""

import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np

from tests.support import parsing
from tests.support.samples import md5, path

FILTER_ABBREVIATIONS = {
    "Red": "R",
    "Green": "G",
    "Blue": "B",
    "Lum": "L",
    "Sii": "SII",
    "Oiii": "OIII",
}


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return list(groups.values())


def place(row):
    return row["folder"], row["file_name"]


def filter_images(files):
    return [
        f
        for f in files
        if ".fit" in f["file_name"] and not f["file_name"].startswith(".")
    ]


def filter_ingest_candidates(files):
    return [f for f in filter_images(files) if "BAD_" not in f["file_name"]]


def parse_file_metadata(files):
    """Return the readable files with their metadata, sorted by folder and file name."""
    rows = []
    for file in sorted(files, key=place):
        header = parsing.values(file["file_bytes"])
        if header is None:
            continue
        header_binnings = [
            parsing.parse_integer(header.get(name)) for name in ("XBINNING", "BINNING")
        ]
        filter_name = "<none>" if header.get("FILTER") is None else header["FILTER"]
        metadata = dict(
            object_name=header.get("OBJECT"),
            obs_ts=parsing.parse_timestamp(header.get("DATE-OBS")),
            ra_text=header.get("OBJCTRA"),
            dec_text=header.get("OBJCTDEC"),
            x=parsing.parse_integer(header.get("NAXIS1")),
            y=parsing.parse_integer(header.get("NAXIS2")),
            frame_type=header.get("IMAGETYP"),
            filter_name=FILTER_ABBREVIATIONS.get(filter_name, filter_name),
            focal_length=parsing.number(header.get("FOCALLEN")),
            exposure=parsing.number(header.get("EXPOSURE")),
            binning=next(
                binning for binning in [*header_binnings, 1] if binning is not None
            ),
            md5sum=md5(file["file_bytes"]),
        )
        rows.append(file | metadata)
    return rows


def add_equipment(tables, row):
    width = None if row["x"] is None else row["x"] * row["binning"]
    cameras = sorted(
        (entry["camera_id"], entry["camera_name"])
        for entry in tables["cameras"]
        if width is not None
        and entry["x_res"] == width
        and entry["camera_name"] is not None
    )
    telescopes = sorted(
        (entry["telescope_id"], entry["telescope_name"])
        for entry in tables["telescopes"]
        if entry["focal_length"] == row["focal_length"]
    )
    default_telescope = None if row["focal_length"] is None else "<unknown>"
    return row | dict(
        sensor_width=width,
        camera=cameras[0][1] if cameras else "<unknown>",
        telescope=telescopes[0][1] if telescopes else default_telescope,
    )


def assign_ids(tables, rows):
    first_id = max((row["id"] for row in tables["frame_catalog"]), default=0) + 1
    return [row | dict(id=frame_id) for frame_id, row in enumerate(rows, first_id)]


def get_catalog_checksums(tables):
    return {row["md5sum"] for row in tables["frame_catalog"]}


def build_library_folder(row):
    telescope, filter_name = (
        None if row[name] == "<none>" else row[name]
        for name in ("telescope", "filter_name")
    )
    middle_segments = [telescope]
    if row["frame_type"] in ("DARK", "BIAS", "DARK_FLAT"):
        middle_segments = [row["frame_type"]]
    elif row["frame_type"] == "FLAT":
        middle_segments = ["FLAT", telescope]
    month = row["obs_ts"] and parsing.get_observing_night(row["obs_ts"]).isoformat()[:7]
    segments = [row["object_name"], row["camera"], *middle_segments, filter_name, month]
    sanitized = [
        "_none_" if v in (None, "", ".", "..") else v.replace("/", "_")
        for v in segments
    ]
    return "/".join(["/library", *sanitized])


def classify_landing_images(tables):
    """Label each landing image with the triage category it is counted under."""
    known_checksums = get_catalog_checksums(tables)

    def classify(file):
        if "BAD_" in file["file_name"]:
            return "bad_files"
        if parsing.parse_cards(file["file_bytes"]) is None:
            return "unreadable_files"
        return (
            "duplicates" if md5(file["file_bytes"]) in known_checksums else "new_files"
        )

    return [
        file | dict(verdict=classify(file))
        for file in filter_images(tables["landing_files"])
    ]


def count_verdicts(files):
    counts = Counter(file["verdict"] for file in files)
    names = ("new_files", "duplicates", "bad_files", "unreadable_files")
    return {name: counts[name] for name in names}


def iter_header_cards(files):
    for file in files:
        header = parsing.parse_cards(file["file_bytes"]) or []
        for pos, keyword in enumerate(map(parsing.keyword, header)):
            if keyword != "CONTINUE":
                yield file | dict(
                    pos=pos, keyword=keyword, value=parsing.value(header, pos)
                )


def join_catalog_to_headers(tables):
    """Return (catalog row, file metadata) pairs for rows with a readable library file."""
    files = {place(file): file for file in parse_file_metadata(tables["library_files"])}
    return [
        (row, files[place(row)])
        for row in tables["frame_catalog"]
        if place(row) in files
    ]


def get_sidecar_location(row):
    name = row["file_name"]
    return row["folder"], None if name is None else name.rsplit(".", 1)[0] + ".wcs"


def lights(rows):
    return [row for row in rows if row["frame_type"] == "LIGHT"]


def iter_solve_attempts(tables):
    sidecars = {place(file): file["file_bytes"] for file in tables["solver_sidecars"]}
    keywords = dict(
        ra_solved="RA", dec_solved="DEC", angle_solved="ANGLE", pixscale="SCALE"
    )
    for row in lights(tables["frame_catalog"]):
        if get_sidecar_location(row) not in sidecars:
            yield row | dict(error="no_sidecar")
        elif (header := parsing.values(sidecars[get_sidecar_location(row)])) is None:
            yield row | dict(error="unreadable")
        else:
            solution = {
                name: parsing.number(header.get(key)) for name, key in keywords.items()
            }
            yield row | solution | dict(
                error="incomplete" if None in solution.values() else None
            )


def get_solved_position(row):
    return row["ra_solved"], row["dec_solved"]


def read_header_cards(tables):
    return iter_header_cards(filter_ingest_candidates(tables["landing_files"]))


def extract_frame_metadata(tables):
    return parse_file_metadata(filter_ingest_candidates(tables["landing_files"]))


def identify_equipment(tables):
    return [add_equipment(tables, row) for row in extract_frame_metadata(tables)]


def list_new_frames(tables):
    known_checksums = get_catalog_checksums(tables)
    return [
        row
        for row in identify_equipment(tables)
        if row["md5sum"] not in known_checksums
    ]


def preview_ids(tables):
    return assign_ids(tables, list_new_frames(tables))


def ingest_landing(tables):
    for row in preview_ids(tables):
        yield row | dict(
            folder=build_library_folder(row),
            file_name=f"{row['id']:06d}_{row['file_name']}",
            orig_folder=row["folder"],
            orig_file=row["file_name"],
        )


def ingest_stream(tables):
    return [copies[0] for copies in group_rows(preview_ids(tables), "md5sum")]


def stage_landing_batch(tables):
    known_checksums = get_catalog_checksums(tables)
    rows = assign_ids(tables, identify_equipment(tables))
    return [row | dict(known=row["md5sum"] in known_checksums) for row in rows]


def ingest_report(tables):
    counts = count_verdicts(classify_landing_images(tables))
    duplicates_as_new = dict(
        new_files=counts["new_files"] + counts["duplicates"], duplicates=0
    )
    yield counts | dict(include_duplicates=False)
    yield counts | duplicates_as_new | dict(include_duplicates=True)


def plan_landing_cleanup(tables):
    triage_results = {
        place(file): file["verdict"] for file in classify_landing_images(tables)
    }
    rows, folders, retained_folders = [], set(), set()
    for file in tables["landing_files"]:
        segments = file["folder"].split("/")
        ancestors = {
            "/".join(segments[:depth]) for depth in range(3, len(segments) + 1)
        }
        folders |= ancestors
        if triage_results.get(place(file)) == "bad_files":
            rows.append(dict(action="delete_file", path=path(file)))
        elif triage_results.get(place(file)) != "new_files":
            retained_folders |= ancestors
    rows += [
        dict(action="remove_folder", path=folder)
        for folder in folders - retained_folders
    ]
    return [row | dict(depth=row["path"].count("/")) for row in rows]


def reidentify_equipment(tables):
    for old, file in join_catalog_to_headers(tables):
        new = add_equipment(tables, file)
        if (old["camera"], old["telescope"]) != (new["camera"], new["telescope"]):
            yield dict(
                id=old["id"],
                old_camera=old["camera"],
                new_camera=new["camera"],
                old_telescope=old["telescope"],
                new_telescope=new["telescope"],
            )


def header_catalog_drift(tables):
    columns = ["exposure", "filter_name", "focal_length", "frame_type", "object_name"]
    for row, file in join_catalog_to_headers(tables):
        timestamps = [parsing.parse_timestamp(row["date_obs"]), file["obs_ts"]]
        distinct_seconds = {ts and ts.replace(microsecond=0) for ts in timestamps}
        drifted_columns = ["date_obs"] * (len(distinct_seconds) - 1) + [
            c for c in columns if row[c] != file[c]
        ]
        if drifted_columns:
            yield dict(
                id=row["id"],
                drifted_columns=",".join(drifted_columns),
                catalog_object=row["object_name"],
                header_object=file["object_name"],
            )


def recover_orphan_frames(tables):
    catalog = tables["frame_catalog"]
    known_checksums = get_catalog_checksums(tables)
    known_locations = set(map(place, catalog))
    files = parse_file_metadata(filter_images(tables["library_files"]))
    orphans = [
        f
        for f in files
        if place(f) not in known_locations and f["md5sum"] not in known_checksums
    ]
    prefixes = [re.match("([0-9]{6,18})_", file["file_name"]) for file in orphans]
    candidate_ids = [prefix and int(prefix[1]) for prefix in prefixes]
    id_counts = Counter(candidate_ids + [row["id"] for row in catalog])
    return [
        f | dict(recovered_id=c if id_counts[c] == 1 else None)
        for f, c in zip(orphans, candidate_ids)
    ]


def restore_from_backup(tables):
    copies = assign_ids(
        tables, parse_file_metadata(filter_ingest_candidates(tables["restore_files"]))
    )
    first_copy_by_checksum = {copy["md5sum"]: copy for copy in reversed(copies)}
    library_checksums = {
        place(file): md5(file["file_bytes"]) for file in tables["library_files"]
    }
    used_copy_ids = set()
    for row in sorted(tables["frame_catalog"], key=lambda row: row["id"]):
        if copy := first_copy_by_checksum.get(row["md5sum"]):
            yield dict(
                old_id=row["id"],
                new_id=copy["id"],
                old_folder=row["folder"],
                old_file=row["file_name"],
                new_folder=copy["folder"],
                new_file=copy["file_name"],
                status="shared_source" if copy["id"] in used_copy_ids else "move",
                damaged=library_checksums.get(place(row)) != row["md5sum"],
            )
            used_copy_ids.add(copy["id"])


def match_backup_copies(tables):
    return restore_from_backup(tables)


def plan_sidecar_moves(tables):
    sidecars = set(map(place, tables["solver_sidecars"]))
    for row in tables["frame_catalog"]:
        if (src := get_sidecar_location(row)) in sidecars:
            prefix = f"{row['id']:06d}_"
            folder = build_library_folder(
                row | dict(obs_ts=parsing.parse_timestamp(row["date_obs"]))
            )
            if (dst := (folder, prefix + src[1].removeprefix(prefix))) != src:
                yield dict(id=row["id"], src_path="/".join(src), dst_path="/".join(dst))


def header_keyword_profile(tables):
    cards = [
        card
        for card in iter_header_cards(filter_images(tables["library_files"]))
        if card["keyword"]
    ]
    for group in group_rows(cards, "keyword"):
        values = [card["value"] for card in group if card["value"] is not None]
        numbers = [
            number for number in map(parsing.number, values) if number is not None
        ]
        yield dict(
            keyword=group[0]["keyword"],
            n_files=len(set(map(place, group))),
            n_cards=len(group),
            n_values=len(values),
            n_distinct=len(set(values)),
            min_number=min(numbers, default=None),
            max_number=max(numbers, default=None),
        )


def collect_plate_solutions(tables):
    return [row for row in iter_solve_attempts(tables) if not row["error"]]


def plate_solution_errors(tables):
    return [row for row in iter_solve_attempts(tables) if row["error"]]


def pointing_errors(tables):
    for row in collect_plate_solutions(tables):
        if pointing := parsing.parse_pointing(row):
            error = parsing.angular_distance(pointing, get_solved_position(row)) * 60
            yield row | dict(error_arcmin=error, off_target=error > 60)


def plate_scale_check(tables):
    cameras_desc = sorted(tables["cameras"], key=lambda entry: -entry["camera_id"])
    sensors = {
        entry["camera_name"]: entry for entry in cameras_desc if entry["camera_name"]
    }
    frames = []
    for row in collect_plate_solutions(tables):
        sensor = sensors.get(row["camera"], {})
        sizes = [
            sensor.get("pixel_size"),
            sensor.get("x_res"),
            row["x"],
            row["pixscale"],
        ]
        if all(size is not None and size > 0 for size in sizes):
            frames.append(
                row | dict(implied=206.265 * sizes[0] * sizes[1] / sizes[2] / sizes[3])
            )
    for group in group_rows(frames, "camera", "focal_length"):
        median = statistics.median(r["implied"] for r in group)
        focal_length = group[0]["focal_length"]
        ratio = median / focal_length if focal_length else None
        yield group[0] | dict(n=len(group), implied_focal_length=median, ratio=ratio)


def sigma_clip(values):
    while True:
        mean, threshold = statistics.fmean(values), 3 * statistics.pstdev(values) + 1e-9
        inliers = [value for value in values if abs(value - mean) <= threshold]
        if inliers == values:
            return inliers
        values = inliers


def clipped_pixel_scales(tables):
    for group in group_rows(
        collect_plate_solutions(tables), "camera", "x", "focal_length"
    ):
        inliers = sigma_clip([row["pixscale"] for row in group])
        yield group[0] | dict(
            n=len(group), n_kept=len(inliers), mean_pixscale=statistics.fmean(inliers)
        )


def frame_drift(tables):
    solved_frames = [
        r | dict(at=parsing.parse_timestamp(r["date_obs"]))
        for r in collect_plate_solutions(tables)
    ]
    timestamped_frames = [
        row | dict(night=parsing.get_observing_night(row["at"]))
        for row in solved_frames
        if row["at"]
    ]
    for group in group_rows(
        timestamped_frames, "object_name", "camera", "telescope", "night"
    ):
        group.sort(key=lambda row: (row["at"], row["id"]))
        for prev, row in zip(group, group[1:]):
            angle_delta = (row["angle_solved"] - prev["angle_solved"]) % 360
            rotation = round(min(angle_delta, 360 - angle_delta), 3)
            yield dict(
                id=row["id"],
                prev_id=prev["id"],
                shift_arcsec=parsing.angular_distance(
                    get_solved_position(prev), get_solved_position(row)
                )
                * 3600,
                rotation_deg=rotation,
                flipped=rotation > 170,
            )


def cluster_positions(positions, radius_deg):
    """Map each position's id to the lowest id in its connected component, comparing all pairs."""
    ids = sorted(positions)
    vectors = np.array(
        [parsing.to_unit_vector(*positions[position_id]) for position_id in ids]
    )
    max_chord = 2 * np.sin(np.radians(radius_deg) / 2)
    labels = np.full(len(ids), -1)
    for start, component_id in enumerate(ids):
        stack = [start] if labels[start] < 0 else []
        while stack:
            distances = np.linalg.norm(vectors - vectors[stack.pop()], axis=1)
            neighbors = np.flatnonzero((distances <= max_chord) & (labels < 0))
            labels[neighbors] = component_id
            stack.extend(neighbors)
    return dict(zip(ids, labels.tolist()))


def sky_field_clusters(tables):
    pointings = {
        row["id"]: parsing.parse_pointing(row)
        for row in lights(tables["frame_catalog"])
    }
    fields = cluster_positions(
        {frame_id: pointing for frame_id, pointing in pointings.items() if pointing},
        0.1001,
    )
    sizes = Counter(fields.values())
    return [
        dict(id=frame_id, field_id=field, field_size=sizes[field])
        for frame_id, field in fields.items()
    ]


def stream_arrival_counts(tables):
    files = [
        file
        | dict(
            hour_start=file["modified_at"].replace(minute=0, second=0, microsecond=0)
        )
        for file in classify_landing_images(tables)
    ]
    for group in group_rows(files, "hour_start"):
        yield group[0] | count_verdicts(group) | dict(
            total_bytes=sum(f["size_bytes"] for f in group)
        )


def stream_target_totals(tables):
    unique_frames = [
        copies[0]
        for copies in group_rows(lights(extract_frame_metadata(tables)), "md5sum")
    ]
    frames = [
        row | dict(night=parsing.get_observing_night(row["obs_ts"]))
        for row in unique_frames
    ]
    for group in group_rows(frames, "object_name", "filter_name", "night"):
        yield group[0] | dict(
            n=len(group), total_exposure=sum(r["exposure"] or 0.0 for r in group)
        )


def stream_solve_backlog(tables):
    sidecar_times = {
        place(file): file["modified_at"] for file in tables["solver_sidecars"]
    }
    for file in lights(parse_file_metadata(filter_images(tables["library_files"]))):
        filed_at = file["modified_at"]
        sidecar_at = sidecar_times.get(get_sidecar_location(file))
        is_on_time = (
            sidecar_at is not None
            and filed_at <= sidecar_at <= filed_at + timedelta(hours=24)
        )
        yield file | dict(
            filed_at=filed_at,
            sidecar_at=sidecar_at if is_on_time else None,
            overdue=not is_on_time,
        )


def stream_integrity_alerts(tables):
    files = {place(file): file for file in tables["library_files"]}
    for row in tables["frame_catalog"]:
        file = files.get(place(row))
        if file and row["md5sum"] not in (None, md5(data := file["file_bytes"])):
            damage = (
                "changed"
                if parsing.parse_cards(data)
                else "unreadable" if data else "empty"
            )
            yield file | dict(id=row["id"], actual_md5=md5(data), damage=damage)


def checksums_by_path(tables, *names):
    return {
        path(file): md5(file["file_bytes"]) for name in names for file in tables[name]
    }


def is_writable_path(target):
    first, *parts = target.split("/")
    return not first and all(
        p not in ("", ".", "..") and len(p.encode()) < 256 for p in parts
    )


def get_catalog_rows_with_path(tables):
    return [row for row in tables["frame_catalog"] if None not in place(row)]


def watch_landing_folder(tables):
    """Simulate ingesting the same three batches as `ingest_new_arrivals`, including duplicates."""
    known_checksums = get_catalog_checksums(tables)
    catalog_ids = [row["id"] for row in tables["frame_catalog"]]
    for batch_number in (1, 2, 3):
        files = [
            f for f in tables["landing_files"] if get_batch_number(f) == batch_number
        ]
        catalog_stub = [dict(id=max(catalog_ids, default=0), md5sum=None)]
        for row in ingest_landing(
            tables | dict(landing_files=files, frame_catalog=catalog_stub)
        ):
            catalog_ids.append(row["id"])
            library_md5 = row["md5sum"] if is_writable_path(path(row)) else None
            yield row | dict(
                known=row["md5sum"] in known_checksums, library_md5=library_md5
            )


def plan_landing_clearance(tables):
    """Yield the cleanup plan expected after ingesting all landing files in one run."""
    accepted = {get_original_path(row): row for row in ingest_landing(tables)}
    ingested = {
        src: row for src, row in accepted.items() if is_writable_path(path(row))
    }
    library_checksums = {path(row): row["md5sum"] for row in ingested.values()}
    library_checksums |= checksums_by_path(tables, "library_files")
    rows = get_catalog_rows_with_path(tables)
    verified_checksums = {
        row["md5sum"]
        for row in rows
        if library_checksums.get(path(row)) == row["md5sum"]
    }
    triage_results = {
        path(file): file["verdict"] for file in classify_landing_images(tables)
    }
    statuses = dict(
        bad_files="bad", unreadable_files="unreadable", duplicates="duplicate"
    )
    removable_by_folder = {}
    for file in tables["landing_files"]:
        current_path = path(file)
        md5sum = md5(file["file_bytes"])
        status = statuses.get(
            triage_results.get(current_path),
            "pending" if current_path in accepted else "other",
        )
        verified = md5sum in verified_checksums if status == "duplicate" else None
        if current_path in ingested:
            status = "filed"
            verified = library_checksums[path(ingested[current_path])] == md5sum
        removable = status == "bad" or (current_path in ingested and verified)
        yield dict(
            path=current_path, status=status, verified=verified, removable=removable
        )
        while (current_path := current_path.rpartition("/")[0]) != "/landing":
            removable_by_folder[current_path] = (
                removable_by_folder.get(current_path, True) and removable
            )
    for folder, removable in removable_by_folder.items():
        yield dict(path=folder, status="folder", verified=None, removable=removable)


def return_ingest_run(tables):
    """Simulate rolling back the second of three ingest runs, assuming no conflicts."""
    for row in ingest_new_arrivals(tables):
        if row["run_no"] == 2 and row["id"]:
            is_filed = row["status"] == "filed"
            yield row | dict(
                landing_path=get_original_path(row),
                library_path=path(row),
                outcome="returned" if is_filed else "withdrawn",
                reason=None,
                in_catalog=False,
                landing_md5=row["md5sum"],
                removable=is_filed,
            )


def get_original_path(row):
    return f"{row['orig_folder']}/{row['orig_file']}"


def ordered_moves(moves):
    """Yield the status and step of each distinct move in a plan by traversing its dependencies."""
    moves = {(src, dst) for src, dst in moves if None not in (src, dst) and src != dst}
    src_counts, dst_counts = (
        Counter(move[index] for move in moves) for index in (0, 1)
    )
    dst_by_src = dict(moves)
    for src, dst in moves:
        chain, target, status = [src], dst, None
        while not status:
            if src_counts[chain[-1]] > 1 or dst_counts[target] > 1:
                status = "clash" if len(chain) == 1 else "blocked"
            elif target == src or target not in dst_by_src:
                status = "cycle" if target == src else "chain"
            else:
                chain.append(target)
                target = dst_by_src[target]
        step = len(chain) if status in ("chain", "cycle") else None
        if status == "cycle":
            step = chain.index(min(chain)) or step
        needs_temp_path = status == "cycle" and src == min(chain)
        yield dict(
            src_path=src, dst_path=dst, status=status, parked=needs_temp_path, step=step
        )


def ingest_new_arrivals(tables):
    """Simulate three incremental runs, one for the files modified in each third of a month."""
    catalog = list(tables["frame_catalog"])
    for run_no in (1, 2, 3):
        files = [f for f in tables["landing_files"] if get_batch_number(f) == run_no]
        run_tables = tables | dict(landing_files=files, frame_catalog=list(catalog))
        accepted = {
            (row["orig_folder"], row["orig_file"]): row
            for row in ingest_landing(run_tables)
        }
        readable_locations = set(
            map(place, parse_file_metadata(filter_ingest_candidates(files)))
        )
        for file in filter_images(files):
            row = accepted.get(
                place(file), dict.fromkeys(["id", "folder", "file_name"])
            )
            if "BAD_" in file["file_name"]:
                status = "bad"
            elif row["id"] is None:
                status = (
                    "duplicate" if place(file) in readable_locations else "unreadable"
                )
            else:
                status = "filed" if is_writable_path(path(row)) else "pending"
            library_md5 = row["md5sum"] if status == "filed" else None
            catalog += [dict(id=row["id"], md5sum=library_md5)] if row["id"] else []
            origin = dict(orig_folder=file["folder"], orig_file=file["file_name"])
            yield row | origin | dict(
                run_no=run_no, status=status, library_md5=library_md5
            )


def get_batch_number(file):
    return min((file["modified_at"].day + 9) // 10, 3)


def simulate_moves(moves, checksums):
    """Yield the expected outcome of each move.

    `moves` maps (id, source, target) to the recorded checksums.
    `checksums` maps each existing path to its actual checksum.
    """
    dst_counts = Counter(target for _, _, target in moves)
    for (frame_id, source, target), recorded_checksums in moves.items():
        outcomes = {
            "source_missing": source not in checksums,
            "source_changed": set(recorded_checksums) - {None, checksums.get(source)},
            "present": checksums.get(target) == checksums.get(source),
            "occupied": target in checksums,
            "clash": dst_counts[target] > 1,
            "failed": not is_writable_path(target),
        }
        outcome = next(
            (name for name, condition in outcomes.items() if condition), "copied"
        )
        dst_md5 = checksums.get(source if outcome == "copied" else target)
        yield dict(
            id=frame_id,
            src_path=source,
            dst_path=target,
            outcome=outcome,
            dst_md5=dst_md5,
        )


def restore_damaged_files(tables):
    library_checksums = checksums_by_path(tables, "library_files")
    plan = restore_from_backup(tables)
    backup_paths = {
        row["old_id"]: f"{row['new_folder']}/{row['new_file']}" for row in plan
    }
    rows = [
        row for row in get_catalog_rows_with_path(tables) if row["md5sum"] is not None
    ]
    checksum_counts = Counter(
        target for target, _ in {(path(row), row["md5sum"]) for row in rows}
    )
    for row in rows:
        target, source = path(row), backup_paths.get(row["id"])
        if library_checksums.get(target) == row["md5sum"]:
            continue
        outcome = "restored" if is_writable_path(target) else "failed"
        outcome = (
            "no_copy"
            if not source
            else "conflict" if checksum_counts[target] > 1 else outcome
        )
        yield dict(
            id=row["id"],
            damage="corrupt" if target in library_checksums else "missing",
            src_path=source,
            dst_path=target,
            outcome=outcome,
            dst_md5=(
                row["md5sum"]
                if outcome == "restored"
                else library_checksums.get(target)
            ),
        )


def backup_library(tables):
    files = {place(file): file["file_bytes"] for file in tables["library_files"]}
    backup_checksums = {
        copy["md5sum"]
        for copy in parse_file_metadata(
            filter_ingest_candidates(tables["restore_files"])
        )
    }
    rows_by_checksum = defaultdict(list)
    for row in sorted(tables["frame_catalog"], key=lambda row: row["id"]):
        if row["md5sum"] is not None and row["purged"] != "TRUE":
            rows_by_checksum[row["md5sum"]].append(row)
    for md5sum, rows in rows_by_checksum.items():
        verified_rows = [
            row
            for row in rows
            if place(row) in files and md5(files[place(row)]) == md5sum
        ]
        status = (
            "backed_up"
            if md5sum in backup_checksums
            else "copied" if verified_rows else "no_intact_file"
        )
        copy = dict.fromkeys(["source_id", "backup_path", "size_bytes", "backup_md5"])
        if status == "copied":
            suffix = ".gz" * verified_rows[0]["file_name"].endswith(".gz")
            target = f"/restore/by_content/{md5sum[:2]}/{md5sum}_1.fits{suffix}"
            copy = dict(
                zip(
                    copy,
                    [
                        verified_rows[0]["id"],
                        target,
                        len(files[place(verified_rows[0])]),
                        md5sum,
                    ],
                )
            )
        yield dict(md5sum=md5sum, n_frames=len(rows), status=status) | copy
