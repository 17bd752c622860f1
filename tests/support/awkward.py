"""Generate a small archive in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupt files and malformed text.
Values are sampled from short lists so that edge cases also collide in groups and joins.
"""

import gzip
import random

from tests.support.samples import (
    CAMERAS,
    TELESCOPES,
    card,
    file,
    make_fits_bytes,
    make_catalog_row,
    make_image_bytes,
    md5,
    path,
    make_sidecar_bytes,
    sidecar_of,
    make_staged_row,
)

OBJECT_NAMES = [
    "M31",
    "m 31",
    "M_31",
    "M42",
    "Étoile",
    "étoile",
    " M42 ",
    "a/b",
    "..",
    ".",
    "",
    None,
]
OBJECT_NAMES += [
    "_CALIBRATION_",
    "-Masters-",
    "CALIBRATION",
    "😀masters\n",
    "_calıbratıon_",
    "<none>",
]
OBJECT_NAMES += ['say "hi",\r\nbye\\', "～", "😀", "-", " "]
OBSERVATION_TIMES = [
    *(
        f"2021-01-0{day}T{time_of_day}"
        for day in (1, 2)
        for time_of_day in ("11:59:59", "12:00:00")
    ),
    *(
        f"2021-01-01T{time_of_day}"
        for time_of_day in ("21:00:00", "21:30:00", "22:00:00.000001", "20:30:00")
    ),
    "2021-01-01 21:00:00.9999999",
    "2021-01-31T21:00:00",
    "2021-02-01T21:00:00",
    "2021-03-14T02:30:00",
    "2021-11-07T01:30:00",
    "1969-12-31T23:59:59.5",
    "2021-02-01",
    "2021-02-29",
    "2021-01-01T24:00:00",
    "2021-01-01T23:59:60",
    "2021-01-01T21:00",
    "2021-01-01T21:00:00Z",
    "2021-01-01\n",
    " 2021-01-01",
    "0000-01-01",
    "",
    None,
]
POINTINGS = [
    *(("00 00 10", f"+27 {minutes:02d} 00") for minutes in range(0, 60, 6)),
    ("23:59:59.5", "27:30:00.5"),
    ("23 59 50", "+27 30 00"),
    ("00 04 00", "-00 18 00"),
    ("00 03 59.99", "-01 00 00"),
    ("00 04 00", "-00 00 00"),
    ("06 00 00", "+89 58 00"),
    ("18 00 00", "+89 58 00"),
    ("12 00 00", "+90 00 00"),
    ("12 00 00", "-90 00 00.0"),
    ("12 00 00", "+90 00 01"),
    ("24 00 00", "+10 00 00"),
    ("01 60 00", "+10 00 00"),
    ("1 00 00", "+10 00 00"),
    ("12.5", "40.1"),
    ("00 00 10", None),
    (None, None),
]
FRAME_TYPES = (
    ["LIGHT"] * 12
    + ["DARK", "FLAT"] * 3
    + ["BIAS", "DARK_FLAT", "Light", "lıght", "", None]
)
FILTERS = ["R", "R", "Red", "red", "Ha", "Oiii", "Duo/7nm", "<none>", "", None]
FLAGS = [None] * 4 + ["FALSE", "FALSE", "TRUE", "true", "1", ""]
NUMERIC_STRINGS = [
    "952",
    " 952.0 ",
    "1.35D+02",
    "1.35d2",
    ".5",
    "5.",
    "+7",
    "1e999",
    "NaN",
    "9f",
    "",
    None,
]
ARRIVAL_TIMES = [
    *(
        f"2021-01-01T{time_of_day}"
        for time_of_day in ("12:00:00", "12:10:00", "12:20:00.000001", "12:59:59.9")
    ),
    "2021-01-01T13:00:00",
    "2021-01-02T12:00:00",
    "2021-01-02T12:00:00.000001",
    "2021-03-14T02:30:00",
]


def make_edge_case_contents():
    """Return readable and unreadable file contents that exercise each header format rule."""
    base_image = make_image_bytes("plain")
    end_offset = base_image.index(b"END     ")
    history_cards = [f"HISTORY step {step}" for step in range(700)]
    return [
        base_image,
        make_image_bytes(
            1, "OBJECT  = 'Barnard''s a/b  ' / it's a comment", "EXPOSURE= 1.2D+02 / s"
        ),
        make_image_bytes(
            2, "OBJECT    set by hand", "FILTER  =", "FOCALLEN=          / mm"
        ),
        make_image_bytes(
            3, "OBJECT  = 'never closed", "FILTER  = ''", "IMAGETYP= 'ends in '''"
        ),
        make_image_bytes(
            4,
            "OBJECT  = 'a long &'",
            "CONTINUE  ' name&  ' / more",
            "CONTINUE  'indeed'",
        ),
        make_image_bytes(
            5,
            "OBJECT  = 'kept&'",
            "COMMENT END of it",
            "CONTINUE  'too late'",
            "ENDTIME = 1",
        ),
        make_image_bytes(
            6, "OBJECT  = 'two&&'", "CONTINUE  ''", "CONTINUE  'x'", "CONTINUE  'stray'"
        ),
        make_image_bytes(
            7,
            "OBJECT  = 'cut&'",
            "CONTINUE  no quotes",
            "CONTINUE  'x'",
            "",
            " OBJECT = 'y'",
        ),
        make_image_bytes(
            8, "OBJECT  = '" + "n" * 68 + "'", "'QUOTED = 1", "        = 'no keyword'"
        ),
        make_image_bytes(
            9,
            "OBJECT  = '" + "n" * 69,
            "FILTER  ='Red'",
            "IMAGETYP= LIGHT",
            "NOTE    = a&",
        ),
        make_image_bytes(
            10,
            "OBJECT  = ' N\xe9buleuse\n\t\x85\xa0'",
            "T\xc9MP    = \t5",
            "exposure= 1",
        ),
        make_image_bytes(
            11, "COMMENT".ljust(72) + "END", "HISTORY " + card("OBJECT", "decoy")
        ),
        make_image_bytes(12, NAXIS1=2328, XBINNING=2, BINNING=3),
        make_image_bytes(13, NAXIS1=2328.0, XBINNING=1.5, BINNING="2"),
        make_image_bytes(14, NAXIS1=2147483647, NAXIS2=2147483648, XBINNING=2147483647),
        make_image_bytes(15, NAXIS1=3000, FOCALLEN="1.35E2", EXPOSURE=None, EXPTIME=30),
        make_image_bytes(
            16, NAXIS1="wide", FOCALLEN=500, EXPOSURE="300 s", FILTER=None
        ),
        make_image_bytes(
            17, FOCALLEN=None, OBJECT=None, DATE_OBS=None, IMAGETYP="FLAT"
        ),
        make_image_bytes(18, *history_cards[:30]),
        make_image_bytes(19, *history_cards),
        make_fits_bytes(),
        make_fits_bytes(pixels=make_fits_bytes(card("OBJECT", "second header"))),
        base_image[: end_offset + 80],
        base_image[: end_offset + 79],
        base_image[:8],
        base_image[:6],
        b"",
        b"\x1f",
        b"not an image at all" * 20,
        b"SIMPLEST" + base_image[8:],
        b"END".ljust(80) + base_image,
        gzip.compress(make_image_bytes(20), mtime=0),
        gzip.compress(base_image[:100], mtime=0)
        + gzip.compress(base_image[100:], mtime=0),
        gzip.compress(make_image_bytes(21, *history_cards), mtime=0),
        gzip.compress(base_image, mtime=0)[:-4],
        gzip.compress(base_image, mtime=0)[:-8] + bytes(8),
        gzip.compress(base_image[:end_offset], mtime=0),
        gzip.compress(b"", mtime=0),
        b"\x1f\x8b",
    ]


def generate_tables(seed=1):
    rng = random.Random(seed)
    catalog = _catalog(rng)
    library = _generate_library_files(rng, catalog)
    landing = _generate_landing_files(rng)
    sessions = [
        dict(
            id=session_id,
            session_name="run",
            create_date=rng.choice([1615689000, -1, 0, None]),
        )
        for session_id in range(1, 31)
    ]
    return dict(
        cameras=CAMERAS,
        telescopes=TELESCOPES,
        frame_catalog=catalog,
        library_files=library,
        landing_files=landing,
        restore_files=_generate_backup_files(rng, library),
        solver_sidecars=_generate_sidecars(rng, catalog),
        catalog_backup=_generate_catalog_backup(rng, catalog),
        staged_frames=_generate_staged_rows(rng, library, landing),
        process_log=sessions,
        process_log_files=[
            dict(
                id=link_id,
                session_id=rng.randint(4, 33),
                image_id=7 * rng.randint(1, 70),
            )
            for link_id in range(1, 80)
        ],
    )


def _generate_frame_metadata(rng):
    ra_text, dec_text = rng.choice(POINTINGS)
    return dict(
        object_name=rng.choice(OBJECT_NAMES + ["M31"] * 12 + [None] * 2),
        date_obs=rng.choice(OBSERVATION_TIMES + OBSERVATION_TIMES[:9] * 3),
        ra_text=ra_text,
        dec_text=dec_text,
        x=rng.choice([4656] * 6 + [2500, 0, None]),
        frame_type=rng.choice(FRAME_TYPES),
        filter_name=rng.choice(FILTERS),
        exposure=rng.choice([60.0] * 5 + [0.0, -0.0, 0.1, -1.0, None]),
        camera=rng.choice(
            ["Mono16"] * 8 + ["Square", "Sizeless", "<unknown>", "<none>", None]
        ),
        telescope=rng.choice(
            ["Refractor"] * 6 + ["Lens 135/2", "<unknown>", "<none>", "", None]
        ),
    )


def _catalog(rng):
    rows = []
    for frame_id in [*range(1, 401), 999_999, 1_000_000, 12_345_678]:
        standard_name = f"{frame_id:06d}_a.fit"
        edge_case_names = [
            f"{frame_id:09d}_a.b.fits",
            f"000007_{standard_name}",
            f"{frame_id}_a.fit",
            f"{frame_id:06d}_",
        ]
        edge_case_names += [f"{'9' * 25}_{frame_id}.fit", f"٠٠٠٠٠٧_{frame_id}.fit"]
        edge_case_names += ["shared.fit", "shared.fits", None]
        row = make_catalog_row(
            frame_id,
            **_generate_frame_metadata(rng),
            file_name=rng.choice([standard_name] * 20 + edge_case_names),
            folder=rng.choice(
                ["/library/a"] * 9 + ["/library/a/b c", "/library/ab", None]
            ),
            focal_length=rng.choice([952.0] * 4 + [400.0, 0.0, -0.0, None]),
            md5sum=rng.choice(
                [md5(make_image_bytes(frame_id))] * 7
                + [md5(make_image_bytes(frame_id % 5)), None]
            ),
            duplicate=rng.choice([1.0, 0.0, 2.0, None]),
            instances=rng.choice([1.0, 2.5, 1e30, None]),
            purged=rng.choice(FLAGS),
            bad=rng.choice(FLAGS),
            file_not_found=rng.choice([True, False, None]),
        )
        duplicate_metadata = (
            {name: rows[-1][name] for name in _generate_frame_metadata(rng)}
            if frame_id % 10 == 0
            else {}
        )
        rows.append(row | duplicate_metadata)
    return rows


def _deduplicate_by_path(files):
    return list({path(row): row for row in files}.values())


def _filter_rows_with_path(catalog):
    return [row for row in catalog if row["folder"] and row["file_name"]]


def _generate_library_files(rng, catalog):
    edge_case_contents = make_edge_case_contents()
    files = []
    for row in _filter_rows_with_path(catalog):
        frame_content = make_image_bytes(row["id"])
        shared_content = make_image_bytes(row["id"] % 5)
        content = (
            shared_content if row["md5sum"] == md5(shared_content) else frame_content
        )
        file_path = rng.choice([path(row)] * 9 + [f"/library/moved/{rng.random()}.fit"])
        files.append(
            file(
                file_path,
                rng.choice([content] * 90 + edge_case_contents),
                rng.choice(ARRIVAL_TIMES),
            )
        )
    for index, name in enumerate(
        ["000500_a", "000501_a", "0000501_b", "000007_a", "BAD_", ".a"]
    ):
        files.append(
            file(f"/library/lost/{name}.fit", make_image_bytes(f"lost {index}"))
        )
    files.append(file(f"/library/lost/{'1' * 19}_a.fit", make_image_bytes("lost 0")))
    files.append(
        file("/library/notes.txt", make_image_bytes("not named like an image"))
    )
    return _deduplicate_by_path(files)


def _generate_landing_files(rng):
    folders = [
        "/landing",
        "/landing/a",
        "/landing/a b",
        "/landing/a/_b",
        "/landing/.c/～",
    ]
    folders += ["/landing/.c/😀", "/landing/t21:00/50% #1"]
    suffixes = [".fit", ".fits", ".fit.gz", " é:%20<'>.fit"]
    contents = make_edge_case_contents() + [
        make_image_bytes(seed) for seed in (1, 2, 3, 3, "twice", "twice")
    ]
    choices = dict(
        OBJECT=OBJECT_NAMES,
        DATE_OBS=OBSERVATION_TIMES,
        IMAGETYP=FRAME_TYPES,
        FILTER=FILTERS,
    )
    for index in range(60):
        header_values = {
            keyword: rng.choice([text for text in texts if (text or "").isascii()])
            for keyword, texts in choices.items()
        }
        contents.append(
            make_image_bytes(
                f"new {index}", FOCALLEN=rng.choice(NUMERIC_STRINGS), **header_values
            )
        )
    files = [
        file(
            f"{rng.choice(folders)}/_{n}{rng.choice(suffixes)}",
            data,
            rng.choice(ARRIVAL_TIMES),
        )
        for n, data in enumerate(contents)
    ]
    names = [
        "BAD_a.fit",
        "x_BAD_.fit",
        "bad_a.fit",
        "BAD-a.fit",
        "a.FIT",
        ".a.fit",
        "BAD_.txt",
    ]
    for name in names:
        files.append(
            file(f"/landing/named/{name} only/deep/{name}", make_image_bytes(name))
        )
    files.append(file("/landing/emptied/BAD_empty.fit", b""))
    files.append(file("/landing/emptied/night/new.fit", make_image_bytes("leaves")))
    files.append(file("/landing/known/again.fit", make_image_bytes(0)))
    return files


def _generate_backup_files(rng, library):
    name_templates = ["{}.fit"] * 5 + ["BAD_{}.fit", "{}.bak"]
    return [
        file(
            f"/restore/{n % 3}/{rng.choice(name_templates).format(n)}",
            rng.choice(library)["file_bytes"],
        )
        for n in range(120)
    ]


def _generate_sidecars(rng, catalog):
    invalid_contents = [
        make_sidecar_bytes(angle=None),
        make_sidecar_bytes(ra="unsure"),
        make_sidecar_bytes()[:300],
        b"",
    ]
    files = [
        file("/library/a/000001_A.wcs", make_sidecar_bytes()),
        file("/library/gone/a.wcs", make_sidecar_bytes()),
    ]
    for row in _filter_rows_with_path(catalog):
        solution = make_sidecar_bytes(
            ra=rng.choice([0.04, 359.96, 0.5, -0.04, 180.04]),
            dec=rng.choice([27.4, 27.5, 28.4, -27.4, 89.99]),
            angle=rng.choice([5.0, 175.0, 175.001, 185.0, -355.0, 725.5]),
            scale=rng.choice(
                [round(rng.gauss(0.82, 0.01), 4)] * 30 + [0.9, 1.5, 8.2, 0.0]
            ),
        )
        choices = [solution] * 30 + [
            gzip.compress(solution, mtime=0),
            None,
            None,
            *invalid_contents,
        ]
        if (data := rng.choice(choices)) is not None:
            files.append(sidecar_of(row, data, rng.choice(ARRIVAL_TIMES)))
    return _deduplicate_by_path(files)


def _generate_catalog_backup(rng, catalog):
    rows = []
    for row in rng.choices(catalog, k=300) + [
        make_catalog_row(5000),
        make_catalog_row(5000),
    ]:
        changes = rng.sample(
            sorted(_generate_frame_metadata(rng).items()), rng.choice([0, 0, 1, 3])
        )
        rows.append(
            row | dict(changes) | dict(duplicate=None, instances=None, purged=None)
        )
    return rows


def _generate_staged_rows(rng, library, landing):
    locations = [
        (row["folder"], row["file_name"]) for row in library[:12] + landing[:6]
    ]
    locations += [
        ("/gone", "a.fit"),
        ("/library", "a/000001_a.fit"),
        ("/gone", None),
        (None, "a.fit"),
    ]
    rows = []
    for index in range(160):
        has_unique_id = index >= 130
        folder, file_name = rng.choice(locations)
        orig_folder, orig_file = rng.choice(locations + [(None, None)] * 12)
        row = make_staged_row(
            index // 10 if has_unique_id else rng.randint(1, 6),
            2000 + index if has_unique_id else rng.randint(370, 430),
            **_generate_frame_metadata(rng),
            focal_length=rng.choice(NUMERIC_STRINGS),
            md5sum=rng.choice(
                [md5(row["file_bytes"]) for row in library[:12]] + [None]
            ),
            folder=folder,
            file_name=file_name,
            orig_folder=orig_folder,
            orig_file=orig_file,
        )
        rows += [row] if has_unique_id else [row] * rng.choice([1, 1, 2])
    return rows
