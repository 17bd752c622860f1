"""Registry of command-line jobs, grouped by topic."""

from skyledger.astrometry import accuracy, mosaics, search, solutions, solver
from skyledger.catalog import (
    aliases,
    checksums,
    duplicates,
    export,
    history,
    importing,
    quality,
    reserving,
    selections,
    staging,
    typed,
)
from skyledger.ingest import (
    clearance,
    equipment,
    filing,
    incidents,
    landing,
    metadata,
    prefilter,
    rollback,
    triage,
)
from skyledger.integrity import audit, backup, repair
from skyledger.learning import bad_frames, frame_types
from skyledger.plans import (
    cleanup,
    copying,
    layout,
    manifests,
    moves,
    restore,
    sequencing,
    sidecars,
)
from skyledger.reports import calibration, files, processing, rigs, targets, views
from skyledger.sources import folder_tree
from skyledger.streaming import arrivals, ingest, library, watching

JOBS = {
    "Ingest": [
        landing.ingest_landing,
        filing.ingest_folder_tree,
        filing.ingest_new_arrivals,
        incidents.storage_incidents,
        clearance.plan_landing_clearance,
        rollback.return_ingest_run,
        landing.stage_landing_batch,
        triage.ingest_report,
        triage.list_landing_images,
        triage.list_new_frames,
        triage.list_new_frames_by_index,
        landing.preview_ids,
        folder_tree.scan_frame_files,
        metadata.read_header_cards,
        metadata.extract_frame_metadata,
        metadata.checksum_files,
        equipment.identify_equipment,
        equipment.reidentify_equipment,
        prefilter.checksum_prefilter,
    ],
    "Catalog": [
        importing.create_archive,
        typed.load_catalog,
        reserving.reserve_staged_ids,
        staging.append_staged_batches,
        staging.merge_staged_edits,
        export.export_catalog,
        checksums.index_checksums,
        selections.list_light_frames,
        selections.list_calibration_frames,
        selections.list_usable_target_frames,
        quality.catalog_quality_report,
        quality.frame_times,
        quality.filter_spellings,
        history.catalog_snapshot_diff,
        history.file_location_updates,
        aliases.object_alias_groups,
    ],
    "Duplicates": [
        duplicates.mark_duplicates,
        duplicates.list_duplicates,
        duplicates.flagged_duplicates,
        duplicates.find_duplicates,
        duplicates.resaved_exposures,
        duplicates.approx_distinct_content,
    ],
    "Plans": [
        layout.file_reviewed_batch,
        layout.relayout_library,
        layout.repair_id_prefixes,
        moves.resume_interrupted_moves,
        moves.revert_staged_moves,
        cleanup.plan_landing_cleanup,
        cleanup.plan_duplicate_purge,
        sidecars.plan_sidecar_moves,
        sidecars.orphan_sidecars,
        manifests.stacking_manifests,
        sequencing.order_planned_moves,
        copying.copy_planned_files,
    ],
    "Integrity": [
        audit.audit_library,
        audit.integrity_spot_check,
        audit.header_catalog_drift,
        repair.backfill_checksums,
        repair.relink_moved_files,
        repair.recover_orphan_frames,
        restore.restore_from_backup,
        restore.match_backup_copies,
        restore.backup_coverage,
        backup.backup_library,
        backup.restore_damaged_files,
    ],
    "Reports": [
        targets.target_summary,
        targets.integration_rollup,
        targets.filter_balance,
        targets.nightly_progress,
        targets.imaging_runs,
        targets.top_targets_by_month,
        calibration.calibration_summary,
        calibration.calibration_sets,
        calibration.match_darks,
        calibration.match_flats,
        calibration.calibration_gaps,
        rigs.image_scales,
        rigs.rig_summary,
        rigs.unknown_equipment,
        processing.process_session_summary,
        processing.process_session_families,
        processing.unprocessed_lights,
        files.folder_storage_rollup,
        files.header_keyword_profile,
        files.frequent_header_values,
        files.approx_arrival_delays,
        views.query_views,
    ],
    "Astrometry": [
        solver.solve_light_frames,
        solutions.collect_plate_solutions,
        solutions.plate_solution_errors,
        accuracy.pointing_errors,
        accuracy.plate_scale_check,
        accuracy.clipped_pixel_scales,
        accuracy.frame_drift,
        search.cone_search,
        search.sky_coverage,
        search.suggest_object_names,
        search.sky_field_clusters,
        mosaics.mosaic_panel_overlaps,
    ],
    "Streams": [
        watching.watch_landing_folder,
        ingest.ingest_stream,
        arrivals.stream_arrival_counts,
        arrivals.stream_target_totals,
        arrivals.stream_transfer_bursts,
        library.stream_solve_backlog,
        library.stream_integrity_alerts,
    ],
    "Models": [frame_types.predict_frame_type, bad_frames.predict_bad_frames],
}
