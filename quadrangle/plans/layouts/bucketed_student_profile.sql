FROM {{student_profile}}
