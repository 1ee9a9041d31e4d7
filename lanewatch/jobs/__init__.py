"""Jobs that write data: preprocess, load, detect and publish. Each is safe to rerun."""
