"""Structured Streaming jobs.

Each job reads its input as a file stream, processes all available data, and returns its output table.
Rerunning with the same ``output_dir`` resumes from the checkpoint; setting the ``every`` trigger interval
keeps the job running. No watermarks are used because invoices can arrive months late and must still be counted.
"""
