"""Build the flat report and its components, and export it as edit sheets."""
