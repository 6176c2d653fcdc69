"""Migration targets: file-based tables or a running application."""
