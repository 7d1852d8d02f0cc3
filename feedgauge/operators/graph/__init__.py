"""User graph operators on the message log, used to assign contacts to the same experiment arm."""
