"""Jobs that write and maintain tables. Each can be interrupted at any point and safely rerun."""
