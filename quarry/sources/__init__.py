"""Sources: landing folders of files and the request, reply and history logs."""
